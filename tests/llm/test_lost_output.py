"""Every operator, and the pipeline, returns the same rows when stages have to be computed again."""

import pytest

import corpus_pipeline
from supplytrace.llm import queries
from supplytrace.session import run_in_parallel
from tests.comparing import collect_rows
from tests.losing import losing_shuffle_output

REPORT_JOBS = (
    corpus_pipeline.run,
    queries.common_lines,
    queries.nearest_neighbours,
    queries.repeated_substrings,
    queries.document_languages,
    queries.sentence_piece_ids,
    queries.page_articles,
    queries.exact_copies,
    queries.license_findings,
    queries.near_copies,
    queries.packed_pieces,
)


@pytest.mark.slow
def test_results_survive_the_loss_of_shuffle_output(session, corpus_dir):
    def run_all():
        return run_in_parallel(
            session,
            lambda report: sorted(collect_rows(report(session, corpus_dir))),
            REPORT_JOBS,
        )

    undisturbed = run_all()
    with losing_shuffle_output(session):
        disturbed = run_all()
    assert all(undisturbed.values())
    assert [
        report.__name__
        for report in REPORT_JOBS
        if disturbed[report] != undisturbed[report]
    ] == []
