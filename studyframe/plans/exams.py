"""Eye-exam pipelines: typing the hand-typed sheet, pairing pre and post measurements, densities.

The exam sheet has one row per participant, date, session and phase (Pre or Post), with 19
free-text metric columns. The study day is not recorded: it is the rank of the exam date
among the participant's dates, so a missed visit shifts later days down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyframe import config
from studyframe.config import Metric
from studyframe.functions import exam as exam_text
from studyframe.functions import labels
from studyframe.functions.text import to_number
from studyframe.operators import density, ordering, pairing, stats

PAIR_KEY = ("participant_id", "study_day", "daily_session")
META = ("device_type", "session_type", "moderator", "intake_score", "age", "age_bin")


def dated(raw: DataFrame) -> DataFrame:
    """Exam rows with the repaired, parsed ``exam_date`` and its rank as ``study_day``."""
    with_date = raw.withColumn("exam_date", exam_text.parse_date(F.col("date_raw")))
    return ordering.dense_rank_within(with_date, "participant_id", "exam_date", "study_day")


def with_session_meta(raw: DataFrame, lookup: DataFrame | None) -> DataFrame:
    """Exam rows with date, study day, session metadata and age bin; several lookup matches give several rows.

    Without a lookup the metadata is NULL and every exam row stays one row.
    """
    rows = dated(raw)
    if lookup is None:
        kinds = dict.fromkeys(META, "string") | {"intake_score": "double", "age": "double"}
        return rows.withColumns({name: F.lit(None).cast(kind) for name, kind in kinds.items()})
    meta = lookup.select(*PAIR_KEY, "device_type", "session_type", "moderator", "intake_score", "age")
    return rows.join(meta, list(PAIR_KEY), "left").withColumn("age_bin", labels.age_bin(F.col("age")))


def parsed_metric(text: Column, parser: Column) -> tuple[Column, Column]:
    """(number, failure flag) of a metric's text given the name of its parser.

    The text is first rewritten by its parser (list mean, fraction denominator); both the number
    and the failure flag are read from the rewritten text.
    """
    rewritten = (F.when(parser == "list", exam_text.mean_of_list(text))
                 .when(parser == "fraction", exam_text.fraction_denominator(text)).otherwise(text))
    return to_number(rewritten), exam_text.is_failure(rewritten)


def prepare_exams(raw: DataFrame, lookup: DataFrame, metrics: Sequence[Metric] = config.METRICS) -> DataFrame:
    """Typed exam table: date, study day, session metadata, and a number and failure flag per metric.

    The day is ranked over all rows before any filter.
    """
    joined = with_session_meta(raw, lookup)
    metric_cols = []
    for m in metrics:
        number, failed = parsed_metric(F.col(m.name), F.lit(m.parser))
        metric_cols += [number.alias(f"{m.name}_numeric"), failed.alias(f"{m.name}_failed")]
    return joined.select(
        "row_no", "participant_id", "exam_date", "study_day", "daily_session", "phase", "time_raw", "examiner",
        "device_type", "session_type", "moderator", "intake_score", "age", "age_bin", *metric_cols)


def observations(raw: DataFrame, lookup: DataFrame | None, metrics: Sequence[Metric] = config.METRICS) -> DataFrame:
    """One row per exam row and metric, labelled ``failed``, ``valid`` or ``missing``.

    The sheet is unpivoted to (metric, text) first and each text parsed by one expression that
    switches on the metric's parser, so the plan stays the same size for any number of
    metrics. Only failure-tracking metrics can be ``failed``; the rest ignore their flags.
    """
    entries = F.array(*[F.struct(F.lit(m.name).alias("metric"), F.col(m.name).alias("text"),
                                 F.lit(m.parser).alias("parser"), F.lit(m.tracks_failures).alias("tracks"))
                        for m in metrics])
    base = with_session_meta(raw, lookup)
    long = base.select("row_no", *PAIR_KEY, "phase", "examiner", *META, F.explode(entries).alias("__m"))
    number, failed = parsed_metric(F.col("__m.text"), F.col("__m.parser"))
    long = long.withColumns({"value": number, "failed": failed & F.col("__m.tracks")})
    status = (F.when(F.col("failed"), F.lit("failed")).when(F.col("value").isNotNull(), F.lit("valid"))
              .otherwise(F.lit("missing")))
    return long.select(F.col("__m.metric").alias("metric"), "row_no", *PAIR_KEY, "phase",
                       labels.level_position(F.col("phase"), config.PHASE_ORDER).alias("phase_order"),
                       "examiner", *META, "value", status.alias("status"), "failed")


def deltas(obs: DataFrame) -> DataFrame:
    """Post minus pre per metric and session pair, from measurements; see :func:`sheet_deltas`."""
    return _changes(pairing.pre_post_pairs(obs, ["metric", *PAIR_KEY], carry=["row_no", "value", "failed"],
                                           pre_carry=[*META, "examiner"]))


def sheet_pairs(raw: DataFrame, lookup: DataFrame | None, metrics: Sequence[Metric] = config.METRICS) -> DataFrame:
    """Every Pre exam row with every Post row of its session, one row per metric with both values and failure flags.

    Rows pair on participant, day and session with NULL matching NULL; k Pre and j Post rows
    give k x j pairs. Whole exam rows are paired and unpivoted afterwards, so the join moves each
    of them once and not once per metric. Metadata and examiner come from the Pre row.
    """
    rows = with_session_meta(raw, lookup).withColumn("texts", F.array(*[F.col(m.name) for m in metrics]))
    pairs = pairing.pre_post_pairs(rows, PAIR_KEY, carry=["row_no", "texts"], pre_carry=[*META, "examiner"])
    cells = F.array(*[F.struct(F.lit(m.name).alias("metric"), F.lit(m.parser).alias("parser"), F.lit(m.tracks_failures).alias("tracks"),
                               F.col("pre_texts")[i].alias("pre_text"), F.col("post_texts")[i].alias("post_text"))
                      for i, m in enumerate(metrics)])
    long = pairs.select("pre_row_no", "post_row_no", *PAIR_KEY, *META, "examiner", F.inline(cells))
    for side in ("pre", "post"):
        number, failed = parsed_metric(F.col(f"{side}_text"), F.col("parser"))
        long = long.withColumns({f"{side}_value": number, f"{side}_failed": failed & F.col("tracks")})
    return long.drop("parser", "tracks", "pre_text", "post_text")


def sheet_deltas(raw: DataFrame, lookup: DataFrame | None, metrics: Sequence[Metric] = config.METRICS) -> DataFrame:
    """Post minus pre per metric and session pair; a failed side marks the pair and nulls the delta."""
    return _changes(sheet_pairs(raw, lookup, metrics))


def _changes(pairs: DataFrame) -> DataFrame:
    failed = F.col("pre_failed") | F.col("post_failed")
    return pairs.select(
        "metric", F.col("pre_row_no"), F.col("post_row_no"), *PAIR_KEY,
        F.col("pre_value"), F.col("post_value"),
        F.when(~failed, F.col("post_value") - F.col("pre_value")).alias("delta"), failed.alias("delta_failed"),
        *META, "examiner")


def valid_deltas(d: DataFrame) -> DataFrame:
    return d.filter(F.col("delta").isNotNull() & ~F.col("delta_failed"))


def delta_summary(d: DataFrame, by: Sequence[str] = ("metric",), with_totals: bool = True) -> DataFrame:
    """Mean valid delta, valid and failed pair counts per group; totals of pairs and participants."""
    keys = stats.unique_keys(by)
    valid = F.col("delta").isNotNull() & ~F.col("delta_failed")
    aggs = [F.avg(F.when(valid, F.col("delta"))).alias("mean_delta"),
            F.count_if(valid).cast("bigint").alias("n_valid"),
            F.count_if(F.col("delta_failed")).cast("bigint").alias("n_failed")]
    if with_totals:
        aggs += [F.count("*").cast("bigint").alias("n_pairs"),
                 F.count_distinct("participant_id").cast("bigint").alias("participants")]
    return d.dropna(subset=keys).groupBy(*keys).agg(*aggs)


def delta_density(d: DataFrame, by: Sequence[str] = ("metric",), n_points: int = config.KDE_POINTS,
                  bw_factor: float = config.KDE_BW_FACTOR, approx_accuracy: int | None = None) -> DataFrame:
    """Kernel density of the valid deltas per group; groups with a NULL key part are left out."""
    keys = list(by)
    return density.kde_density(valid_deltas(d).dropna(subset=keys), "delta", keys, n_points, bw_factor,
                               approx_accuracy)


def delta_bandwidths(d: DataFrame, by: Sequence[str] = ("metric",), bw_factor: float = config.KDE_BW_FACTOR) -> DataFrame:
    keys = list(by)
    return density.kde_bandwidth(valid_deltas(d).dropna(subset=keys), "delta", keys, bw_factor)


def facet_cells(d: DataFrame, row: str = "device_type", col: str = "session_type") -> DataFrame:
    """Valid and failed pair counts for every observed row x column cell per metric, empty cells zero.

    The grid per metric comes from the sets of observed labels, exploded; labels are few, so
    the sets stay small whatever the number of pairs.
    """
    cells = d.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
    valid = F.col("delta").isNotNull() & ~F.col("delta_failed")
    counts = cells.groupBy("metric", row, col).agg(F.count_if(valid).alias("n_valid"),
                                                   F.count_if(F.col("delta_failed")).alias("n_failed"))
    labels_ = cells.groupBy("metric").agg(F.collect_set(row).alias("__rows"), F.collect_set(col).alias("__cols"))
    grid = (labels_.select("metric", F.explode("__rows").alias(row), "__cols")
            .select("metric", row, F.explode("__cols").alias(col)))
    return grid.join(counts, ["metric", row, col], "left").select(
        "metric", row, col, F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
        F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"))


def phase_means(obs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean of the valid values and their count per metric, groups and phase (Pre and Post only)."""
    valid = obs.filter((F.col("status") == "valid") & F.col("phase").isin(*config.PHASE_ORDER))
    keys = stats.unique_keys(["metric", *by, "phase"])
    return valid.dropna(subset=keys).groupBy(*keys).agg(F.avg("value").alias("mean"),
                                                        F.count("*").cast("bigint").alias("n"))


def valid_pairs(pairs: DataFrame) -> DataFrame:
    """Of the pairs of a sheet, those with a valid Pre and a valid Post value."""
    valid = [F.col(f"{side}_value").isNotNull() & ~F.coalesce(f"{side}_failed", F.lit(False)) for side in ("pre", "post")]
    return pairs.where(valid[0] & valid[1]).select("metric", "pre_row_no", "post_row_no", *PAIR_KEY, "pre_value", "post_value")


def failure_rates(obs: DataFrame) -> DataFrame:
    """Valid, failed and missing counts per metric and phase, with the failed share."""
    df = obs.filter(F.col("phase").isin(*config.PHASE_ORDER))
    counts = df.groupBy("metric", "phase").agg(
        *[F.count_if(F.col("status") == s).cast("bigint").alias(s) for s in ("valid", "failed", "missing")])
    total = F.col("valid") + F.col("failed") + F.col("missing")
    return counts.withColumn("total", total.cast("bigint")).withColumn(
        "failed_share", F.col("failed") / F.col("total"))


def study_days(raw: DataFrame) -> DataFrame:
    """Per participant and non-NULL exam date: its rank among the participant's dates and its rows."""
    d = dated(raw).filter(F.col("exam_date").isNotNull() & F.col("participant_id").isNotNull())
    return d.groupBy("participant_id", "exam_date").agg(F.first("study_day").alias("study_day"),
                                                        F.count("*").cast("bigint").alias("rows"))


def dates_parsed(raw: DataFrame) -> DataFrame:
    """Per distinct non-NULL date text: the parsed date (NULL when nothing fits) and its rows."""
    d = raw.filter(F.col("date_raw").isNotNull())
    return d.groupBy("date_raw").agg(F.count("*").cast("bigint").alias("rows")).withColumn(
        "exam_date", exam_text.parse_date(F.col("date_raw"))).select("date_raw", "exam_date", "rows")


def metric_label(metric: str) -> str:
    """The display label of an exam metric, with the eye it was measured on."""
    eye = config.EYE_LABELS.get(metric.rsplit("_", 1)[-1])
    return config.METRIC_LABELS[metric] + (f" \u2014 {eye}" if eye else "")


def metric_labels(raw: DataFrame) -> DataFrame:
    """Every metric with its label, its place in display order and the number of filled cells."""
    names = list(config.METRIC_LABELS)
    counts = raw.agg(*[F.count_if(F.col(m) != "").alias(m) for m in names])
    rows = [F.struct(F.lit(m).alias("metric"), F.lit(metric_label(m)).alias("label"), F.lit(i).alias("position"),
                     F.col(m).alias("recorded")) for i, m in enumerate(names, 1)]
    return counts.select(F.inline(F.array(*rows)))


def typed_failures(raw: DataFrame) -> DataFrame:
    """Cells typed as a failed test, judged before parsing; ``shown`` tells whether the parsed value still says so."""
    cells = F.array(*[F.struct(F.lit(m.name).alias("metric"), F.lit(m.parser).alias("parser"), F.col(m.name).alias("typed"))
                      for m in config.METRICS if m.tracks_failures])
    long = dated(raw).select("row_no", "participant_id", "exam_date", "study_day", "daily_session", "phase", "examiner", F.inline(cells))
    failed = long.where(exam_text.is_failure(F.col("typed")))
    return failed.select("metric", "row_no", "participant_id", "exam_date", "study_day", "daily_session", "phase", "examiner",
                         "typed", parsed_metric(F.col("typed"), F.col("parser"))[1].alias("shown"))


def selection_views(raw: DataFrame, lookup: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Change and pre/post means of every metric for chosen participants; ``participants`` is the selection's size."""
    chosen = raw.where(F.col("participant_id").isin(*ids))
    obs = observations(chosen, lookup)
    changes = sheet_deltas(chosen, lookup).groupBy("metric").agg(F.count("delta").alias("n_pairs"), F.avg("delta").alias("mean_delta"),
                                                F.count_if("delta_failed").alias("n_failed"))
    valid = [F.when((F.col("status") == "valid") & (F.col("phase") == phase), F.col("value")) for phase in config.PHASE_ORDER]
    points = obs.groupBy("metric").agg(F.count(valid[0]).alias("n_pre"), F.avg(valid[0]).alias("pre_mean"),
                                       F.count(valid[1]).alias("n_post"), F.avg(valid[1]).alias("post_mean"))
    return (metric_labels(chosen).select("metric", "label").join(changes, "metric", "left").join(points, "metric", "left")
            .na.fill(0, ["n_pairs", "n_failed", "n_pre", "n_post"])
            .select("metric", "label", "n_pairs", "mean_delta", "n_failed", "n_pre", "pre_mean", "n_post", "post_mean",
                    F.lit(len(ids)).cast("bigint").alias("participants")))


def detectable_changes(raw: DataFrame, metrics: Sequence[Metric] = config.METRICS) -> DataFrame:
    """Per metric: how much people's own Pre values vary, and how many session changes exceed that.

    A change is detectable at 1.96 standard errors of the difference of two values of one person. Rows
    with the same ``row_no`` are one exam row.
    """
    rows = raw.dropDuplicates(["row_no"])
    baseline = observations(rows, None, metrics).where((F.col("phase") == "Pre") & (F.col("status") == "valid") & F.col("participant_id").isNotNull())
    people = baseline.groupBy("metric", "participant_id").agg(F.count("*").alias("n"), F.var_pop("value").alias("variance"))
    spread = people.groupBy("metric").agg(F.sum("n").alias("n_values"), F.count("*").alias("n_participants"),
                                          F.sum(F.col("n") * F.col("variance")).alias("squares"))
    spare = F.col("n_values") - F.col("n_participants")
    spread = spread.withColumn("within_sd", F.when(spare > 0, F.sqrt(F.col("squares") / spare)))
    names = raw.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m.name) for m in metrics])).alias("metric"))
    limits = names.join(spread, "metric", "left").select(
        "metric", F.coalesce("n_values", F.lit(0)).alias("n_values"), F.coalesce("n_participants", F.lit(0)).alias("n_participants"),
        "within_sd", (1.96 * F.sqrt(F.lit(2.0)) * F.col("within_sd")).alias("detectable_change"))
    limit, delta = F.col("detectable_change"), F.col("delta")
    counted = (sheet_deltas(rows, None, metrics).where(delta.isNotNull()).join(limits.select("metric", "detectable_change"), "metric")
               .groupBy("metric").agg(F.count("*").alias("pairs"), F.count_if(delta > limit).alias("risen"), F.count_if(delta < -limit).alias("fallen")))
    return limits.join(counted, "metric", "left").select(
        *limits.columns, F.coalesce("pairs", F.lit(0)).alias("pairs"),
        *[F.when(limit.isNotNull(), F.coalesce(c, F.lit(0))).alias(c) for c in ("risen", "fallen")])
