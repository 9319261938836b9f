"""Invoice anomaly scoring: an audit queue ranked by each invoice's deviation from its insurer's baseline.

Five signals are computed per billing line, and an invoice takes the maximum of each over its lines:

* ``rare_item``: how much less often the insurer is billed for the item than insurers in general.
* ``odd_quantity``: how far the quantity deviates from the baseline for the item and insurer.
* ``corrections``: how often the line's item, date or quantity was changed.
* ``undelivered`` and ``unrecorded``: the share of the item-month's billed quantity that is not backed
  by deliveries or by clinical records, respectively.

The ``score`` combines the positive z-scores of the signals, standardized per insurer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.functions.dates import period
from supplytrace.functions.quantities import safe_divide
from supplytrace.marts.gaps import CAPTURE_STAGES, item_month_totals
from supplytrace.operators.ordering import Ordering, row_number
from supplytrace.operators.skew import lookup_join
from supplytrace.operators.versions import VERSION_ORDER, latest_version
from supplytrace.schema import BILLING, ITEM_MONTH_KEY, ROW_KEY
from supplytrace.scratch import materialize
from supplytrace.sources.dataset import Dataset

SIGNALS = ("rare_item", "odd_quantity", "corrections", "undelivered", "unrecorded")
INVOICE_KEY = ("nro_factura", "obra_social")

# Weight of the prior, in lines. Baselines with few lines shrink towards the item's overall mean.
PRIOR_LINES = 3

# Added to every standard deviation, so that tiny deviations do not score high when the variance is near zero.
MIN_SPREAD = 0.1


def score_invoices(history: DataFrame) -> DataFrame:
    """Return the queue ``position``, ``score``, main ``reason`` and signals for each invoice and insurer.

    ``history`` is the union of the raw histories of deliveries, clinical records and billing.
    Lines without an invoice number are not scored.
    """
    invoices = materialize(
        _compute_line_signals(history)
        .groupBy(*INVOICE_KEY)
        .agg(
            F.count("*").alias("lines"),
            *[F.max(name).cast("double").alias(name) for name in SIGNALS],
        )
    )
    insurer_stats = invoices.groupBy("obra_social").agg(
        F.struct(*[F.avg(name).alias(name) for name in SIGNALS]).alias("mean"),
        F.struct(
            *[(F.stddev_pop(name) + MIN_SPREAD).alias(name) for name in SIGNALS]
        ).alias("spread"),
    )
    mean, stddev = F.col("mean"), F.col("spread")
    z_scores = {
        name: F.greatest((F.col(name) - mean[name]) / stddev[name], F.lit(0.0))
        for name in SIGNALS
    }
    # Round to six decimals to hide floating-point noise in the means, which depends on summation order.
    score = F.round(F.sqrt(sum(z * z for z in z_scores.values())), 6)
    top_signal = F.greatest(
        *[
            F.struct(z.alias("by"), F.lit(name).alias("name"))
            for name, z in z_scores.items()
        ]
    )
    reason = F.when(score > 0, top_signal["name"])
    scored = materialize(
        lookup_join(invoices, insurer_stats, ["obra_social"]).select(
            *INVOICE_KEY,
            score.alias("score"),
            reason.alias("reason"),
            "lines",
            *SIGNALS,
        )
    )
    queue = scored.withColumn("priority", 0 - F.col("score"))
    ordering = Ordering.measure(queue, [], ["priority", *INVOICE_KEY])
    return ordering.annotate(queue, position=row_number()).select(
        "position", *scored.columns
    )


def _compute_line_signals(history: DataFrame) -> DataFrame:
    """Compute every anomaly signal for the latest version of each billing line."""
    tracked_cols = ("insumo_codigo", "fecha", "cantidad")
    log_quantity = F.signum("cantidad") * F.log1p(F.abs("cantidad"))
    lines = materialize(
        history.filter(F.col("table_name") == BILLING.name)
        .groupBy("id")
        .agg(
            F.max(F.struct(*VERSION_ORDER, *INVOICE_KEY, *tracked_cols)).alias(
                "current"
            ),
            (F.count_distinct(*tracked_cols) - 1).alias("corrections"),
        )
        .select("current.*", "corrections")
        .filter(F.col("nro_factura") != "")
        .select(
            *INVOICE_KEY,
            "insumo_codigo",
            period(),
            log_quantity.alias("magnitude"),
            "corrections",
        )
    )
    with_baselines = lookup_join(
        lines, _compute_billing_baselines(lines), ["obra_social", "insumo_codigo"]
    )
    return (
        lookup_join(
            with_baselines,
            _compute_overbilling_ratios(history),
            ITEM_MONTH_KEY,
            "left",
            like=lines,
        )
        .withColumn(
            "odd_quantity",
            F.abs(F.col("magnitude") - F.col("usual_magnitude")) / F.col("item_spread"),
        )
        .fillna(0.0, ["undelivered", "unrecorded"])
    )


def _compute_overbilling_ratios(history: DataFrame) -> DataFrame:
    """Return the item-months billed above their delivered or recorded quantity, with the overbilled shares."""
    billed = F.col("qty_facturacion")
    ratios = item_month_totals(
        latest_version(history, ROW_KEY).filter("cantidad > 0"), CAPTURE_STAGES
    ).select(
        *ITEM_MONTH_KEY,
        safe_divide(F.greatest(billed - F.col("qty_entrega"), F.lit(0)), billed).alias(
            "undelivered"
        ),
        safe_divide(F.greatest(billed - F.col("qty_hc"), F.lit(0)), billed).alias(
            "unrecorded"
        ),
    )
    return materialize(ratios.filter("undelivered > 0 OR unrecorded > 0"))


def _compute_billing_baselines(lines: DataFrame) -> DataFrame:
    """Compute the item's rarity and the smoothed mean log quantity for each insurer and item."""
    count = F.col("lines")
    log_qty = F.col("magnitude")
    pairs = materialize(
        lines.groupBy("obra_social", "insumo_codigo").agg(
            F.count("*").alias("lines"),
            F.sum(log_qty).alias("sizes"),
            F.sum(log_qty * log_qty).alias("squares"),
        )
    )
    mean = F.sum("sizes") / F.sum(count)
    variance = F.greatest(F.sum("squares") / F.sum(count) - mean * mean, F.lit(0.0))
    items = pairs.groupBy("insumo_codigo").agg(
        F.sum(count).alias("item_lines"),
        mean.alias("item_mean"),
        (F.sqrt(variance) + MIN_SPREAD).alias("item_spread"),
    )
    insurers = materialize(
        pairs.groupBy("obra_social").agg(F.sum(count).alias("insurer_lines"))
    )
    expected_count = F.col("item_lines") * (
        F.col("insurer_lines") / pairs.agg(F.sum(count)).scalar()
    )
    baselines = lookup_join(
        lookup_join(pairs, items, ["insumo_codigo"]),
        insurers,
        ["obra_social"],
        like=pairs,
    ).select(
        "obra_social",
        "insumo_codigo",
        F.greatest(F.log((expected_count + 1) / (count + 1)), F.lit(0.0)).alias(
            "rare_item"
        ),
        (
            (F.col("sizes") + PRIOR_LINES * F.col("item_mean")) / (count + PRIOR_LINES)
        ).alias("usual_magnitude"),
        "item_spread",
    )
    return materialize(baselines)


def billing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all invoices for audit by how anomalous their items, quantities and corrections are."""
    return score_invoices(Dataset(spark, data_dir).history(*CAPTURE_STAGES))
