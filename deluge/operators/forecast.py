"""Forecast operators: file-path parsing, cycle completeness, cycle choice, daily reduction.

Each forecast row carries the path of the channel file it came from,
``nwm.YYYYMMDD/<folder>/nwm.tHHz.<range>.channel_rt[_1].fLLL.conus.nc``;
the cycle (date + hour), range and lead hour live only in that path.  A cycle
is usable only when every expected lead arrived.  All cycles are judged in
one aggregation, and the newest complete cycle within the look-back is a
second aggregation, in place of a retry loop.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deluge.functions.timetext import add_hours, day_start

PATH_RE = (r"^nwm\.(\d{8})/([A-Za-z0-9_]+)/nwm\.t(\d{2})z\.(short_range|medium_range|long_range)"
           r"\.channel_rt(_1)?\.f(\d{3})\.conus\.nc$")

# Expected lead hours per range: (first, last, step).
LEADS = {"short_range": (1, 17, 1), "medium_range": (3, 237, 3), "long_range": (6, 714, 6)}
# Cycle spacing in hours and look-back tries per range (the requested cycle is try 0).
CYCLE_STEP = {"short_range": 1, "medium_range": 3, "long_range": 6}
LOOKBACK_TRIES = {"short_range": 24, "medium_range": 16, "long_range": 8}
RANGE_ALIASES = {"short": "short_range", "shortrange": "short_range", "short_range": "short_range",
                 "medium": "medium_range", "mediumrange": "medium_range", "medium_range": "medium_range",
                 "long": "long_range", "longrange": "long_range", "long_range": "long_range"}
FILL_MIN = 0.0


def canonical_range(name: str) -> str:
    key = name.strip().lower().replace("-", "_").replace(" ", "")
    if key not in RANGE_ALIASES:
        raise ValueError(f"unknown forecast range {name!r}")
    return RANGE_ALIASES[key]


def expected_leads_table(spark) -> DataFrame:
    """(forecast_range, lead_hour) for every expected lead, built from the range rules."""
    rows = [(r, lead) for r, (a, b, s) in LEADS.items() for lead in range(a, b + 1, s)]
    return spark.createDataFrame(rows, "forecast_range string, lead_hour int")


def leads_expected(range_col) -> F.Column:
    e = F.lit(None).cast("int")
    for r, (a, b, s) in LEADS.items():
        e = F.when(range_col == r, F.lit((b - a) // s + 1)).otherwise(e)
    return e


def is_expected_lead(range_col, lead_col) -> F.Column:
    cond = F.lit(False)
    for r, (a, b, s) in LEADS.items():
        cond = cond | ((range_col == r) & lead_col.between(a, b) & (F.pmod(lead_col - a, F.lit(s)) == 0))
    return cond


def parse_path(df: DataFrame, col: str = "file_path") -> DataFrame:
    """Add cycle_time, folder, forecast_range, lead_hour, valid_time and ``parsed`` from the path."""
    p = F.col(col)
    g = lambda i: F.regexp_extract(p, PATH_RE, i)
    ok = p.rlike(PATH_RE)
    day = F.when(ok, F.try_to_date(g(1), "yyyyMMdd"))
    hour = F.when(ok, g(3).cast("int"))
    cycle = F.when(day.isNotNull() & (hour < 24), add_hours(day_start(day), hour))
    lead = F.when(ok, g(6).cast("int"))
    return (df.withColumn("cycle_time", cycle)
            .withColumn("folder", F.when(ok, g(2)))
            .withColumn("forecast_range", F.when(ok, g(4)))
            .withColumn("lead_hour", lead)
            .withColumn("valid_time", add_hours(F.col("cycle_time"), F.col("lead_hour")))
            .withColumn("parsed", F.col("cycle_time").isNotNull()))


def quarantine_reason(df: DataFrame) -> F.Column:
    return (F.when(~F.col("parsed"), F.lit("unparseable_path"))
            .when(F.col("streamflow") < FILL_MIN, F.lit("fill_value")))


def ingest(forecasts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(forecast table, quarantine) from raw forecast rows.

    One row per (forecast_range, cycle_time, lead_hour, feature_id); when a key
    has two values the larger is kept.
    """
    parsed = parse_path(forecasts).withColumn("reason", quarantine_reason(forecasts))
    bad = parsed.where(F.col("reason").isNotNull()).select("file_path", "feature_id", "streamflow", "reason")
    good = parsed.where(F.col("reason").isNull())
    keys = ["forecast_range", "cycle_time", "lead_hour", "feature_id"]
    table = good.groupBy(*keys).agg(F.max("streamflow").alias("discharge"))
    table = table.select("forecast_range", "cycle_time", "lead_hour",
                         add_hours(F.col("cycle_time"), F.col("lead_hour")).alias("valid_time"),
                         "feature_id", "discharge")
    return table, bad


def cycle_completeness(forecasts: DataFrame) -> DataFrame:
    """Per (forecast_range, cycle_time): expected leads present and completeness.

    Rows are reduced to distinct file paths first (a map-side partial
    aggregation), so paths are parsed once per file rather than once per
    reach row, and the count is over lead files, not over reaches.
    """
    leads = (parse_path(forecasts.select("file_path").distinct()).where(F.col("parsed"))
             .select("forecast_range", "cycle_time", "lead_hour").distinct())
    agg = leads.groupBy("forecast_range", "cycle_time").agg(
        F.count_if(is_expected_lead(F.col("forecast_range"), F.col("lead_hour"))).cast("int").alias("leads_present"))
    return (agg.withColumn("leads_expected", leads_expected(F.col("forecast_range")))
            .withColumn("complete", F.col("leads_present") == F.col("leads_expected")))


def floor_cycle_hour(range_name: str, hour: int) -> int:
    """Requested hour floored to a cycle of the range: short as is (clamped), medium 3 h, long 6 h."""
    h = max(0, min(23, int(hour)))
    step = CYCLE_STEP[range_name]
    return h - h % step


def default_cycle(forecast_range: str, date: str | None = None, hour: int | None = None,
                  now: datetime | None = None) -> tuple[str, int]:
    """(day 'yyyy-MM-dd', cycle hour) to ask for when the day or hour is not given.

    The day defaults to today (UTC).  Without an hour the current UTC hour
    is used, except for the short range before minute 45, when the hour
    before is used (the current cycle is not out yet).  The hour is then
    floored to a cycle of the range.  ``now`` makes the choice repeatable.
    """
    rng = canonical_range(forecast_range)
    now = now or datetime.now(timezone.utc)
    day = date.strip() if date else now.strftime("%Y-%m-%d")
    if hour is None:
        hour = now.hour - 1 if (rng == "short_range" and now.minute < 45) else now.hour
    return day, floor_cycle_hour(rng, int(hour))


def requested_cycles(requests: DataFrame) -> DataFrame:
    """(forecast_range, requested_cycle) from (forecast_range, date, hour) rows."""
    step = F.coalesce(*[F.when(F.col("forecast_range") == r, F.lit(s)) for r, s in CYCLE_STEP.items()])
    h = F.least(F.greatest(F.col("hour").cast("int"), F.lit(0)), F.lit(23))
    floored = h - F.pmod(h, step)
    return requests.select("forecast_range",
                           add_hours(day_start(F.col("date").cast("date")), floored).alias("requested_cycle")).distinct()


def latest_complete_cycle(completeness: DataFrame, requests: DataFrame) -> DataFrame:
    """Newest complete cycle at or before each requested cycle within the look-back.

    Candidates are the requested cycle stepped back k times (k = 0 … tries−1);
    they are generated per request with ``sequence`` and matched to complete
    cycles with an equi-join, then the smallest k wins.
    """
    req = requested_cycles(requests)
    step = F.coalesce(*[F.when(F.col("forecast_range") == r, F.lit(s)) for r, s in CYCLE_STEP.items()])
    tries = F.coalesce(*[F.when(F.col("forecast_range") == r, F.lit(n)) for r, n in LOOKBACK_TRIES.items()])
    cand = (req.withColumn("k", F.explode(F.sequence(F.lit(0), tries - 1)))
            .withColumn("cycle_time", F.col("requested_cycle") - F.make_interval(hours=F.col("k") * step)))
    done = completeness.where("complete").select("forecast_range", "cycle_time")
    hit = (cand.join(done, ["forecast_range", "cycle_time"])
           .groupBy("forecast_range", "requested_cycle").agg(F.min(F.struct("k", "cycle_time")).alias("b")))
    return (req.join(hit, ["forecast_range", "requested_cycle"], "left")
            .select("forecast_range", "requested_cycle", F.col("b.cycle_time").alias("chosen_cycle"),
                    F.col("b.k").cast("int").alias("steps_back")))


def reduce_column(reducer: str, col: str = "discharge") -> F.Column:
    reducer = reducer.strip().lower()
    if reducer in ("maximum", "max"):
        return F.max(col)
    if reducer in ("minimum", "min"):
        return F.min(col)
    if reducer == "median":
        return F.median(col)
    if reducer == "mean":
        return F.avg(col)
    raise ValueError(f"unknown reducer {reducer!r}; use minimum, median, maximum or mean")


def valid_day(cycle_time, lead_hour) -> F.Column:
    """Calendar day of a lead: cycle date + (lead + cycle hour) div 24 days."""
    return F.date_add(F.to_date(cycle_time), ((lead_hour + F.hour(cycle_time)) / 24).cast("int"))


def daily_reduce(rows: DataFrame, reducer: str, keys: list[str]) -> DataFrame:
    """Reduce lead rows (with cycle_time, lead_hour, discharge) to one value per valid day."""
    return (rows.withColumn("valid_day", valid_day(F.col("cycle_time"), F.col("lead_hour")))
            .groupBy(*keys, "valid_day")
            .agg(reduce_column(reducer).alias("discharge"), F.count(F.lit(1)).cast("int").alias("leads")))


def path_problems(forecasts: DataFrame) -> DataFrame:
    """Distinct bad file paths with the first broken rule: parse, folder, lead or cycle."""
    p = parse_path(forecasts.select("file_path").distinct())
    d = F.to_date("cycle_time")
    folder = (F.when(F.col("forecast_range") == "short_range", F.lit("short_range"))
              .when(F.col("forecast_range") == "medium_range",
                    F.when(d.between(F.lit("2018-09-17").cast("date"), F.lit("2019-06-18").cast("date")),
                           F.lit("medium_range")).otherwise(F.lit("medium_range_mem1")))
              .when(F.col("forecast_range") == "long_range", F.lit("long_range_mem1")))
    step = F.coalesce(*[F.when(F.col("forecast_range") == r, F.lit(s)) for r, s in CYCLE_STEP.items()])
    reason = (F.when(~F.col("parsed"), F.lit("parse"))
              .when(F.col("folder") != folder, F.lit("folder"))
              .when(~is_expected_lead(F.col("forecast_range"), F.col("lead_hour")), F.lit("lead"))
              .when(F.pmod(F.hour("cycle_time"), step) != 0, F.lit("cycle")))
    return p.select("file_path", reason.alias("reason")).where(F.col("reason").isNotNull())
