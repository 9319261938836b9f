"""Tests for JDBC extraction, using an in-memory Derby database embedded in the Spark JVM."""

from uuid import uuid4

import pytest

from supplytrace.cli.main import main
from supplytrace.functions.dates import MICROSECOND
from supplytrace.ingest.watermarks import pending_rows
from supplytrace.schema import BILLING, STOCK
from tests.building import make_df, hour
from tests.clinic import to_source_dfs, make_clinic_tables

# Synthetic strings chosen to cover edge cases.
LINES = [
    {
        "id": row_id,
        "insumo_nombre": name,
        "cantidad": "-0.30",
        "updated_at": hour(index) + 7 * MICROSECOND,
    }
    for index, (row_id, name) in enumerate(
        [(-(2**63), ""), (-3, "pad  "), (0, 'ñ\n"x"'), (2**63 - 1, "y" * 40_000)]
    )
]

# 64 hourly updates, plus a bulk update of 64 more rows at the midpoint.
STEADY_AND_BURST_ROWS = [
    {"updated_at": hour(offset)} for offset in [*range(64), *[31.5] * 64]
]


@pytest.fixture(scope="module")
def url(spark):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    jdbc_url = f"jdbc:derby:memory:{uuid4().hex}"
    tables = to_source_dfs(spark, make_clinic_tables()) | {
        "lines": make_df(spark, BILLING.schema, LINES),
        "bursts": make_df(spark, BILLING.schema, STEADY_AND_BURST_ROWS),
        STOCK: make_df(spark, STOCK.schema, [{"captured_at": hour(0)}] * 3).drop(
            "captured_at"
        ),
    }
    for name, df in tables.items():
        df.write.jdbc(f"{jdbc_url};create=true", f'"{name}"')
    return jdbc_url


@pytest.mark.slow
def test_nightly_pipeline_runs_from_jdbc_source(url, tmp_path, capsys):
    assert (
        main(
            [
                "nightly",
                "--source",
                url,
                "--warehouse",
                str(tmp_path),
                "--readers",
                "2",
                "--recheck",
            ]
        )
        == 0
    )
    assert "insumo_evento: published 124 rows" in capsys.readouterr().out
