"""Data quality checks for the inputs and report: missing or invalid values, dropped rows, join fan-out and drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    make_date,
    max_by,
    month,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from nearsky.functions.conditions import LABELS, RULES, rule_label
from nearsky.functions.formatting import round_coordinate
from nearsky.functions.geo import valid_point
from nearsky.functions.measures import MEASURES, READINGS, is_plausible
from nearsky.functions.parsing import MISSING_MARKER, parse_number
from nearsky.operators import records, report
from nearsky.operators.joins import join_lookup, force_shuffle_join
from nearsky.operators.places import PLACE_POINT
from nearsky.operators.records import STATION_DAY_KEY
from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.workspace import materialize

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_missing_values(observations: DataFrame) -> DataFrame:
    """Count numeric, NA, blank and unparseable raw values per station and measure, with the min and max."""

    def profile_measure(measure: str) -> Column:
        text = col(measure)
        number = col(f"{measure}_number")
        return struct(
            lit(measure).alias("measure"),
            count("*").alias("records"),
            count(number).alias("numbers"),
            count_if(text == MISSING_MARKER).alias("na_values"),
            count_if(text.isNull() | (text == "")).alias("blanks"),
            F.min(number).alias("lowest"),
            F.max(number).alias("highest"),
        )

    parsed = observations.withColumns(
        {f"{name}_number": parse_number(col(name)) for name in MEASURES}
    )
    profiles = parsed.groupBy("station").agg(
        array(*map(profile_measure, MEASURES)).alias("profiles")
    )
    invalid_count = col("records") - col("numbers") - col("na_values") - col("blanks")
    return profiles.select("station", inline("profiles")).select(
        "station",
        "measure",
        "records",
        "numbers",
        "na_values",
        "blanks",
        invalid_count.alias("junk"),
        "lowest",
        "highest",
    )


def find_implausible_readings(observations: DataFrame) -> DataFrame:
    """Return one row per record and failed plausibility check, with the offending ``reading``."""
    violations = {
        measure: when(~is_plausible(measure), col(measure)) for measure in MEASURES
    }
    violations["min_above_max"] = when(
        col("min_temp") > col("max_temp"), col("min_temp")
    )
    return (
        records.clean_records(observations)
        .select(
            "record_id",
            *STATION_DAY_KEY,
            posexplode(array(*violations.values())).alias("index", "reading"),
        )
        .filter(col("reading").isNotNull())
        .select(
            "record_id",
            get(lit(list(violations)), "index").alias("check_name"),
            *STATION_DAY_KEY,
            "reading",
        )
    )


def count_rule_matches(
    observations: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each condition rule, count the records that match it, are labelled by it, or have a null input."""
    counts = [
        struct(
            lit(rule_no).alias("rule_no"),
            lit(rule.label).alias("conditions"),
            count_if(rule.holds(settings.thresholds)).alias("holds"),
            count_if(col("rule_no") == rule_no).alias("decides"),
            count_if(col(rule.column).isNull()).alias("untestable"),
        )
        for rule_no, rule in enumerate(RULES, 1)
    ]
    labelled = records.label(records.cast_measures(observations), settings)
    return labelled.agg(array(*counts).alias("counts")).select(inline("counts"))


def audit_station_list(
    stations: DataFrame, station_codes: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return per-table row counts and the first failed check for each station name in any of the three tables."""
    stations, station_codes, observations = (
        table.filter(col("station").isNotNull())
        for table in (stations, station_codes, observations)
    )
    station_counts = stations.groupBy("station").agg(
        count("*").alias("station_rows"),
        count_distinct(when(valid_point(), col("latitude")), col("longitude")).alias(
            "points"
        ),
    )
    is_shared = (F.min("station") != F.max("station")).alias("shared")
    shared_code_flags = (
        station_codes.filter(col("code").isNotNull()).groupBy("code").agg(is_shared)
    )
    code_counts = (
        join_lookup(station_codes, shared_code_flags, ["code"], "left")
        .groupBy("station")
        .agg(
            count("*").alias("code_rows"),
            count_distinct("code").alias("codes"),
            bool_or("shared").alias("shares_code"),
        )
    )
    record_counts = observations.groupBy("station").agg(count("*").alias("records"))

    count_cols = ["station_rows", "code_rows", "records", "points", "codes"]
    status = (
        when(col("station_rows") == 0, "unlisted")
        .when(col("points") == 0, "no_point")
        .when(col("records") == 0, "no_records")
        .when(col("code_rows") == 0, "no_code")
        .when(greatest("station_rows", "code_rows") > 1, "repeated")
        .otherwise("ok")
    )
    joined = station_counts.join(code_counts, "station", "full").join(
        record_counts, "station", "full"
    )
    return (
        joined.fillna(0)
        .fillna(False)
        .select("station", *count_cols, "shares_code", status.alias("status"))
    )


def report_dropouts(
    places: DataFrame,
    stations: DataFrame,
    observations: DataFrame,
    station_codes: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each place's line count in the full report and the ``outcome`` that explains it."""
    assigned = report.assign(places.select(PLACE_POINT), stations, settings, how="left")
    outcome = (
        when(~valid_point(), "bad_point")
        .when(col("station").isNull(), "no_station")
        .when(col("records") == 0, "no_record")
        .when(col("code_rows") == 0, "no_code")
        .when(col("line_count") > 1, "multiplied")
        .otherwise("reported")
    )
    return report.with_line_counts(
        assigned, observations, station_codes, settings
    ).select(
        "place_id",
        "station",
        col("obs_day").alias("drawn_day"),
        "records",
        "code_rows",
        "line_count",
        outcome.alias("outcome"),
    )


def estimate_report_cardinality(
    places: DataFrame,
    stations: DataFrame,
    observations: DataFrame,
    station_codes: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the full report's lines and estimate its distinct station-days and positions, per state and in total."""
    assigned = report.assign(
        places.select(*PLACE_POINT, "state_code"), stations, settings
    )
    reported = report.with_line_counts(
        assigned, observations, station_codes, settings
    ).filter(col("line_count") > 0)
    hashes = {
        "station_days": xxhash64(*STATION_DAY_KEY),
        "positions": xxhash64(
            round_coordinate(col("latitude")), round_coordinate(col("longitude"))
        ),
    }
    per_state = reported.groupBy("state_code").agg(
        F.sum("line_count").alias("line_count"),
        *(
            hll_sketch_agg(expr, _SKETCH_BITS).alias(name)
            for name, expr in hashes.items()
        ),
    )
    total = per_state.agg(
        F.sum("line_count").alias("line_count"),
        *(hll_union_agg(name).alias(name) for name in hashes),
    )
    rollup = per_state.withColumn("is_total", lit(False)).unionByName(
        total.withColumn("is_total", lit(True)), allowMissingColumns=True
    )
    estimates = [hll_sketch_estimate(name).alias(name) for name in hashes]
    return rollup.select("is_total", "state_code", "line_count", *estimates).fillna(0)


def compute_condition_drift(
    places: DataFrame,
    stations: DataFrame,
    observations: DataFrame,
    station_codes: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare each label's share of the full report and of the daily history, for each month of the year.

    Each record is weighted by the number of report lines it would produce, which avoids building the report.
    """
    place_counts = (
        report.assign(places.select(PLACE_POINT), stations, settings)
        .groupBy(STATION_DAY_KEY)
        .count()
    )
    weights = place_counts.join(
        report.count_station_codes(station_codes), "station"
    ).select(
        *STATION_DAY_KEY, (col("count") * col("code_rows")).alias("lines_per_record")
    )

    valid_records = records.filter_valid_station_days(
        records.filter_sampled_year(observations, settings)
    )
    station_days = (
        records.label(records.cast_measures(valid_records), settings)
        .groupBy(STATION_DAY_KEY)
        .agg(
            rule_label(max_by("rule_no", "record_id")).alias("latest"),
            *(count_if(col("conditions") == label).alias(label) for label in LABELS),
        )
    )
    monthly = (
        station_days.join(weights, STATION_DAY_KEY, "left")
        .groupBy(month("obs_day").alias("month"))
        .agg(
            array(
                *(F.sum(col(label) * col("lines_per_record")) for label in LABELS)
            ).alias("report_rows"),
            array(*(count_if(col("latest") == label) for label in LABELS)).alias(
                "history_days"
            ),
        )
    )

    def get_label_count(counts_col: str) -> Column:
        return coalesce(get(counts_col, "index"), lit(0))

    def get_label_share(counts_col: str) -> Column:
        total = aggregate(
            array_compact(counts_col), lit(0).cast("long"), lambda acc, x: acc + x
        )
        return try_divide(get_label_count(counts_col), total)

    months = places.sparkSession.range(1, 13, numPartitions=1).select(
        col("id").cast("int").alias("month")
    )
    exploded_labels = posexplode(lit(list(LABELS))).alias("index", "conditions")
    month_labels = months.join(monthly, "month", "left").select("*", exploded_labels)
    return month_labels.select(
        make_date(lit(settings.year), "month", lit(1)).alias("month_start"),
        "conditions",
        get_label_count("report_rows").alias("report_rows"),
        get_label_count("history_days").alias("history_days"),
        get_label_share("report_rows").alias("report_share"),
        get_label_share("history_days").alias("history_share"),
    )


def compute_neighbour_error(neighbours: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute mean absolute errors and label agreement between each station and its neighbour on days both reported."""
    edges = materialize(neighbours.filter(col("neighbour").isNotNull()))
    readings = daily.select(
        *STATION_DAY_KEY, struct("conditions", *READINGS.values()).alias("own")
    )
    joined = readings.join(edges.select("station", "neighbour"), "station")
    pairs = joined.join(
        force_shuffle_join(readings.toDF("neighbour", "obs_day", "borrowed")),
        ["neighbour", "obs_day"],
    )
    actual, estimate = col("own"), col("borrowed")
    errors = pairs.groupBy("station").agg(
        count("*").alias("common_days"),
        count_if(actual["conditions"] == estimate["conditions"]).alias(
            "same_conditions"
        ),
        *(
            avg(F.abs(actual[source] - estimate[source])).alias(f"{name}_error")
            for name, source in READINGS.items()
        ),
    )
    return edges.join(errors, "station", "left").fillna(
        0, ["common_days", "same_conditions"]
    )
