"""Operators over the crawl logs: one row per HTTP fetch of a result page (2022, ``html``) or of
the lookup API (2023, ``api``).

The crawler asked for every ordinal of a board in turn and moved to the next board after more
than 20 consecutive misses. :func:`annotate_runs` states that stopping rule over a table.

Scale notes. A board can hold a large share of all candidates, so no operator here puts a whole
board into one window partition. Running counts along a board are computed as a blocked prefix
scan: ordinals are cut into blocks of :data:`BLOCK` ordinals, each block is scanned in its own
window partition, and a small table of per-block totals (at most 2 sources x 100 boards x 1,000
blocks, since candidate numbers have 2 + 6 digits) carries the running values across blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake import schema as S
from scorelake.config import materialize
from scorelake.functions.api import candidate_from_url

BLOCK = 1024
MAX_MISSES = 20
#: Candidates asked for again whose latest answers may be broadcast: about 100 MB.
REFETCHED = 1_000_000


def is_found(status: Column | str = "status") -> Column:
    """True for a 2xx status (a found candidate)."""
    s = F.col(status) if isinstance(status, str) else status
    return s.between(200, 299)


def filter_found(responses: DataFrame) -> DataFrame:
    """Only answered lookups that found a candidate (2xx). The stopping rule needs the misses,
    so apply this after :func:`annotate_runs`, before parsing."""
    return responses.where(is_found())


def html_log(fetches: DataFrame) -> DataFrame:
    """The 2022 log with ``source = 'html'``; the candidate number is ``candidate_no``."""
    return fetches.withColumn("source", F.lit("html"))


def api_log(fetches: DataFrame) -> DataFrame:
    """The 2023 log with ``source = 'api'`` and ``candidate_no`` from the URL's id parameter."""
    return fetches.withColumn("source", F.lit("api")).withColumn("candidate_no", candidate_from_url("url"))


def both_logs(html: DataFrame, api: DataFrame, cols=("source", "candidate_no", "url", "status", "fetched_at")) -> DataFrame:
    """Both crawl logs stacked with ``source`` and ``candidate_no``, in the given columns."""
    return html_log(html).select(*cols).unionByName(api_log(api).select(*cols))


def board_of(candidate_no: Column | str) -> Column:
    """The board of a candidate number: its first two digits, as INT."""
    c = F.col(candidate_no) if isinstance(candidate_no, str) else candidate_no
    return F.substring(c, 1, 2).try_cast("int")


def ordinal_of(candidate_no: Column | str) -> Column:
    """The ordinal of a candidate number: its last six digits, as INT."""
    c = F.col(candidate_no) if isinstance(candidate_no, str) else candidate_no
    return F.substring(c, -S.ORDINAL_DIGITS, S.ORDINAL_DIGITS).try_cast("int")


def outcome_aggs() -> list[Column]:
    """Aggregates giving a candidate's ``outcome``: 'hit' if any row is 2xx, else 'miss' if any is
    404, else 'error'."""
    return [
        F.max(is_found()).alias("_any_hit"),
        F.max(F.col("status") == 404).alias("_any_miss"),
    ]


def outcome_from_aggs() -> Column:
    """The outcome ('hit', 'miss' or 'error') from the aggregates of :func:`outcome_aggs`."""
    return (
        F.when(F.coalesce("_any_hit", F.lit(False)), "hit")
        .when(F.coalesce("_any_miss", F.lit(False)), "miss")
        .otherwise("error")
    )


def lookup_outcomes(log: DataFrame, keys=("source",), extra_aggs: list[Column] | None = None) -> DataFrame:
    """One row per candidate number: ``board_id``, ``ordinal`` and ``outcome``.

    ``extra_aggs`` are computed in the same aggregation (for instance the parsed page of the
    latest found fetch), so the log is shuffled once, as small pre-aggregated rows.
    """
    g = log.where(F.col("candidate_no").isNotNull()).groupBy(*keys, "candidate_no").agg(
        *outcome_aggs(), *(extra_aggs or [])
    )
    return g.select(
        *keys, "candidate_no",
        board_of("candidate_no").alias("board_id"),
        ordinal_of("candidate_no").alias("ordinal"),
        outcome_from_aggs().alias("outcome"),
        *[c for c in g.columns if c not in (*keys, "candidate_no", "_any_hit", "_any_miss")],
    )


def annotate_runs(outcomes: DataFrame, keys=("source", "board_id"), max_misses: int = MAX_MISSES,
                  block: int = BLOCK) -> DataFrame:
    """Add the stopping rule to per-candidate outcomes.

    Adds ``miss_run`` (misses since the latest hit at or before the ordinal; errors neither add nor
    reset; a hit has 0), ``end_ordinal`` (the first miss whose run exceeds ``max_misses``, NULL if
    none), ``kept`` (ordinal before ``end_ordinal``) and ``prev_hit`` (the previous hit ordinal
    of the board, for hits).

    With M(o) the number of misses at or before ordinal o, and h(o) the latest hit at or before o,
    the run is M(o) - M(h(o)). Both are prefix values, computed per block and carried across
    blocks through a small per-block table.
    """
    keys = list(keys)
    rows = outcomes.where(F.col("board_id").isNotNull() & F.col("ordinal").isNotNull()).withColumn(
        "_block", F.floor(F.col("ordinal") / block)
    )
    hit = F.col("outcome") == "hit"
    miss = F.col("outcome") == "miss"
    in_block = Window.partitionBy(*keys, "_block").orderBy("ordinal").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = (
        rows.withColumn("_lm", F.sum(miss.cast("int")).over(in_block))
        .withColumn("_lmh", F.max(F.when(hit, F.col("_lm"))).over(in_block))
        .withColumn("_lh", F.max(F.when(hit, F.col("ordinal"))).over(in_block))
        .withColumn("_prev_lh", F.max(F.when(hit, F.col("ordinal"))).over(in_block.rowsBetween(Window.unboundedPreceding, -1)))
    )
    # One row per candidate number, joined back to its own block and board summaries below.
    rows = materialize(rows)
    blocks = rows.groupBy(*keys, "_block").agg(
        F.max("_lm").alias("_m"), F.max("_lmh").alias("_mh"), F.max("_lh").alias("_h")
    )
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        blocks.withColumn("_cm", F.coalesce(F.sum("_m").over(before), F.lit(0)))
        .withColumn("_cmh", F.last(F.when(F.col("_mh").isNotNull(), F.col("_cm") + F.col("_mh")), True).over(before))
        .withColumn("_ch", F.last("_h", True).over(before))
        .select(*keys, "_block", "_cm", "_cmh", "_ch")
    )
    # Candidate numbers bound the blocks (see above) and the boards, so both are broadcast: a join
    # on the board would put a large one into one task.
    rows = rows.join(F.broadcast(blocks), [*keys, "_block"])
    m_at = F.col("_cm") + F.col("_lm")
    m_at_hit = F.when(F.col("_lmh").isNotNull(), F.col("_cm") + F.col("_lmh")).otherwise(F.coalesce("_cmh", F.lit(0)))
    rows = rows.withColumn("miss_run", (m_at - m_at_hit).cast("int")).withColumn(
        "prev_hit", F.when(hit, F.coalesce("_prev_lh", "_ch"))
    )
    ends = rows.groupBy(*keys).agg(
        F.min(F.when(miss & (F.col("miss_run") > max_misses), F.col("ordinal"))).alias("end_ordinal")
    )
    rows = rows.join(F.broadcast(ends), keys).withColumn(
        "kept", F.col("end_ordinal").isNull() | (F.col("ordinal") < F.col("end_ordinal"))
    )
    return rows.drop("_block", "_lm", "_lmh", "_lh", "_prev_lh", "_cm", "_cmh", "_ch")


def miss_run_cutoff(fetches: DataFrame, max_misses: int = MAX_MISSES) -> DataFrame:
    """Per candidate number of a log: board, ordinal, outcome, miss run and whether it is kept."""
    o = lookup_outcomes(fetches.withColumn("source", F.lit("log")))
    return annotate_runs(o, max_misses=max_misses).select("board_id", "ordinal", "outcome", "miss_run", "kept")


def response_stats(log: DataFrame, max_misses: int = MAX_MISSES) -> DataFrame:
    """Per source and board: outcome counts, longest miss run, last kept hit, where the range
    ends and how many hits fall after it."""
    r = annotate_runs(lookup_outcomes(log), max_misses=max_misses)
    hit = F.col("outcome") == "hit"
    return r.groupBy("source", "board_id").agg(
        F.count_if(hit).alias("hits"),
        F.count_if(F.col("outcome") == "miss").alias("misses"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
        F.max("miss_run").alias("longest_miss_run"),
        F.max(F.when(hit & F.col("kept"), F.col("ordinal"))).alias("last_kept_hit"),
        F.min("end_ordinal").alias("end_ordinal"),
        F.count_if(hit & ~F.col("kept")).alias("dropped_hits"),
    )


def ordinal_gaps(log: DataFrame) -> DataFrame:
    """Runs of ordinals without a found candidate between two found ones, per source and board."""
    r = annotate_runs(lookup_outcomes(log))
    gaps = r.where((F.col("outcome") == "hit") & (F.col("ordinal") - F.col("prev_hit") > 1))
    return gaps.select(
        "source", "board_id",
        (F.col("prev_hit") + 1).alias("gap_start"),
        (F.col("ordinal") - 1).alias("gap_end"),
        (F.col("ordinal") - F.col("prev_hit") - 1).alias("length"),
    )


def retry_queue(log: DataFrame) -> DataFrame:
    """Candidate numbers that never got an answer (only 5xx or timeouts), with their attempts and
    their latest attempt.

    The latest attempt is found with a hash aggregate over one packed number: the fetch time in
    microseconds times 1,024 plus the status plus one (0 for a timeout), so the maximum is the
    latest row and, among rows of that time, the largest status, a timeout counting lowest.
    """
    answered = is_found() | (F.col("status") == 404)
    packed = F.unix_micros("fetched_at") * 1024 + F.coalesce(F.col("status") + 1, F.lit(0))
    g = log.where(F.col("candidate_no").isNotNull()).groupBy("source", "candidate_no").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(answered).alias("_answered"),
        F.max(packed).alias("_last"),
    )
    last_status = F.pmod(F.col("_last"), F.lit(1024)) - 1
    return g.where(~F.coalesce("_answered", F.lit(False))).select(
        "source", "candidate_no", "attempts",
        F.when(last_status >= 0, last_status).cast("int").alias("last_status"),
        F.timestamp_micros(F.floor(F.col("_last") / 1024)).alias("last_fetched_at"),
    )


def fetch_log_quality(log: DataFrame, window_hours: int = 36) -> DataFrame:
    """Health of each log: volume, exact repeats, distinct URLs and candidates, outcome classes and
    rows later than ``window_hours`` after the log's first fetch.

    Exact repeats are counted on (url, fetched_at): the logs promise that rows equal in those two
    columns are copies, so page bodies never need to be compared or shuffled.
    """
    first = log.groupBy("source").agg(F.min("fetched_at").alias("_first"))
    late = F.col("fetched_at") > F.col("_first") + F.expr(f"INTERVAL {window_hours} HOURS")
    # One row for each log, so it is broadcast.
    return log.join(F.broadcast(first), "source").groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("url", "fetched_at")).alias("repeated_rows"),
        F.count_distinct("url").alias("distinct_urls"),
        F.count_distinct("candidate_no").alias("distinct_candidates"),
        F.count_if(is_found()).alias("found"),
        F.count_if(F.col("status") == 404).alias("not_found"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.count_if(F.col("status").isNull()).alias("timeouts"),
        F.count_if(late).alias("late_rows"),
    )


def host_allowed(url: Column | str, host: str) -> Column:
    """True when the URL's host is ``host`` or one of its subdomains, ignoring case."""
    u = F.col(url) if isinstance(url, str) else url
    h = F.lower(F.try_parse_url(u, F.lit("HOST")))
    return F.coalesce((h == host) | h.endswith("." + host), F.lit(False))


def allowed_host_fetches(log: DataFrame, hosts: dict[str, str]) -> DataFrame:
    """Rows whose URL host is the allowed host of their source (or a subdomain of it)."""
    cond = F.lit(False)
    for source, host in hosts.items():
        cond = cond | ((F.col("source") == source) & host_allowed("url", host))
    return log.where(cond).select("source", "url", "status", "fetched_at")


def request_url(template: str) -> Column:
    """The URL of ``candidate_no``; ``template`` holds ``{candidate_no}``, in the path or in the query
    string."""
    prefix, _, suffix = template.partition("{candidate_no}")
    return F.concat(F.lit(prefix), F.col("candidate_no"), F.lit(suffix))


def request_urls(grid: DataFrame, template: str, allowed_hosts: tuple[str, ...] | None = None) -> DataFrame:
    """Add each candidate number's URL (see :func:`request_url`) and, with ``allowed_hosts``, keep only
    URLs on those hosts or their subdomains."""
    out = grid.withColumn("url", request_url(template))
    if allowed_hosts:
        keep = F.lit(False)
        for host in allowed_hosts:
            keep = keep | host_allowed("url", host)
        out = out.where(keep)
    return out


def numbered(boards: DataFrame, last: str, chunk: int = 10_000) -> DataFrame:
    """One row per row of ``boards`` and ordinal from 1 to its column ``last``, with the zero-padded
    ``candidate_no``.

    Ordinals are generated in chunks, and the chunks are spread over tasks before they are expanded,
    so a large board does not end up in one task.
    """
    starts = boards.where(F.col(last) >= 1).withColumn("_start", F.explode(F.sequence(F.lit(1), F.col(last), F.lit(chunk))))
    ordinals = F.sequence(F.col("_start"), F.least(F.col("_start") + chunk - 1, F.col(last)))
    rows = starts.repartition("board_id", "_start").withColumn("ordinal", F.explode(ordinals)).drop("_start")
    return rows.withColumn("candidate_no", F.format_string("%02d%06d", F.col("board_id"), F.col("ordinal")))


def candidate_grid(boards: DataFrame, url_template: str, max_ordinal: int = 1000) -> DataFrame:
    """Every board and ordinal from 1 to ``max_ordinal``, with the zero-padded candidate number
    and the request URL (``url_template`` with ``{candidate_no}`` in it). ``boards`` needs a
    ``board_id`` column."""
    if not 1 <= max_ordinal <= S.MAX_ORDINAL:
        raise ValueError(f"max_ordinal must be between 1 and {S.MAX_ORDINAL}")
    asked = boards.select(F.col("board_id").cast("int")).where(F.col("board_id").isNotNull()).distinct()
    grid = numbered(asked.withColumn("_last", F.lit(max_ordinal)), "_last")
    return request_urls(grid.select("board_id", "ordinal", "candidate_no"), url_template)


def without_superseded(fetches: DataFrame) -> DataFrame:
    """The fetches less most answers that a later one replaces.

    Which answers are replaced is found without reading a body, and they are dropped where they are
    read, so their bodies are never shuffled. Beyond :data:`REFETCHED` candidates with several answers
    all fetches are returned; whoever reads them still has to pick the latest.
    """
    times = fetches.where(F.col("status").isNotNull()).groupBy("candidate_no").agg(
        F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last")
    )
    again = materialize(times.where("_first < _last").drop("_first"))
    if not 0 < again.count() <= REFETCHED:
        return fetches
    replaced = F.col("status").isNotNull() & (F.col("fetched_at") < F.col("_last"))
    return fetches.join(F.broadcast(again), "candidate_no", "left").where(~F.coalesce(replaced, F.lit(False))).drop("_last")


def resolve_responses(requests: DataFrame, fetches: DataFrame, missing_status: int | None = 404) -> DataFrame:
    """Pair each request with its stored response by candidate number: the answered fetch (non-NULL
    status) with the latest time. A request without any fetch gets ``missing_status``; one with
    only unanswered fetches gets NULLs."""
    answered = F.col("status").isNotNull()
    latest = F.max_by(
        F.struct("status", "fetched_at", "body"),
        F.when(answered, F.struct("fetched_at", "url")),
    )
    g = without_superseded(fetches).groupBy("candidate_no").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(answered).alias("_answered"), latest.alias("_latest")
    )
    j = requests.join(g, "candidate_no", "left")
    pick = F.when(F.col("_answered"), F.col("_latest"))
    return j.select(
        "board_id", "ordinal", "candidate_no",
        F.when(F.col("_rows").isNull(), F.lit(missing_status)).otherwise(pick.getField("status")).cast("int").alias("status"),
        pick.getField("fetched_at").alias("fetched_at"),
        pick.getField("body").alias("body"),
    )


def crawl_sessions(log: DataFrame, gap_minutes: float = 15) -> DataFrame:
    """Split each source's fetches, in time order, into sessions: a new session starts where the
    time since the previous row exceeds the gap.

    Fetches are first counted in time slots as long as the gap. No session can end inside a slot,
    so sessions are found on the slots, of which there are few however busy the crawl was.
    Returns per session its first and last fetch, rows (repeats counted) and distinct candidate
    numbers.
    """
    gap_us = int(gap_minutes * 60 * 1_000_000)
    time = F.unix_micros("fetched_at")
    rows = log.where(F.col("fetched_at").isNotNull()).select(
        "source", "candidate_no", "fetched_at", (time - F.pmod(time, F.lit(max(gap_us, 1)))).alias("_slot")
    )
    slots = rows.groupBy("source", "_slot").agg(F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last"))
    in_time = Window.partitionBy("source").orderBy("_slot")
    quiet = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_time))
    slots = slots.withColumn("_starts", F.coalesce(quiet > gap_us, F.lit(True))).select(
        "source", "_slot", F.max(F.when(F.col("_starts"), F.col("_first"))).over(in_time).alias("session_start")
    )
    return rows.join(slots, ["source", "_slot"]).groupBy("source", "session_start").agg(
        F.max("fetched_at").alias("session_end"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("candidate_no").alias("candidates"),
    )


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long UTC period holding the timestamp (independent of the session
    time zone)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(t) / step) * step)


def throughput_windows(log: DataFrame, minutes: int = 10) -> DataFrame:
    """Rows per ``minutes``-long UTC window of fetch time and outcome class, per source."""
    start = utc_floor("fetched_at", minutes * 60)
    return log.where(F.col("fetched_at").isNotNull()).groupBy("source", start.alias("window_start")).agg(
        *window_counts()
    ).withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).select(
        "source", "window_start", "window_end", "found", "not_found", "server_errors", "timeouts", "rows"
    )


def window_counts() -> list[Column]:
    """Row counts by outcome class: found, not found, server errors, timeouts, all rows."""
    return [
        F.count_if(is_found()).alias("found"),
        F.count_if(F.col("status") == 404).alias("not_found"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.count_if(F.col("status").isNull()).alias("timeouts"),
        F.count(F.lit(1)).alias("rows"),
    ]


def first_found(log: DataFrame) -> DataFrame:
    """Per source and candidate number, the earliest 2xx fetch time."""
    return log.where(is_found() & F.col("candidate_no").isNotNull()).groupBy("source", "candidate_no").agg(
        F.min("fetched_at").alias("first_found")
    )


def board_progress(first: DataFrame) -> DataFrame:
    """New candidates found per source, board and UTC hour, from per-candidate first finds."""
    return first.groupBy(
        "source", board_of("candidate_no").alias("board_id"), utc_floor("first_found", 3600).alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("new_found"))


def completion_state_aggs() -> list[Column]:
    """Per-candidate state for completion events: outcome flags and the earliest 404 time."""
    return [*outcome_aggs(), F.min(F.when(F.col("status") == 404, F.col("fetched_at"))).alias("first_miss_at")]


def board_completion_events(state: DataFrame, max_misses: int = MAX_MISSES) -> DataFrame:
    """Per source and board whose range ended: the ending ordinal, the last kept hit and when the
    ending run of misses was complete (the latest first-404 time among its misses).

    ``state`` holds one row per source and candidate number with ``_any_hit``, ``_any_miss`` and
    ``first_miss_at`` (see :func:`completion_state_aggs`).
    """
    o = state.select(
        "source", "candidate_no", board_of("candidate_no").alias("board_id"),
        ordinal_of("candidate_no").alias("ordinal"), outcome_from_aggs().alias("outcome"), "first_miss_at",
    )
    r = annotate_runs(o, max_misses=max_misses).where(F.col("end_ordinal").isNotNull())
    last_hit = r.groupBy("source", "board_id").agg(
        F.max(F.when((F.col("outcome") == "hit") & F.col("kept"), F.col("ordinal"))).alias("last_kept_hit"),
        F.min("end_ordinal").alias("end_ordinal"),
    )
    in_run = (
        (F.col("outcome") == "miss")
        & (F.col("ordinal") > F.coalesce("last_kept_hit", F.lit(0)))
        & (F.col("ordinal") <= F.col("end_ordinal"))
    )
    ended = r.drop("end_ordinal").join(F.broadcast(last_hit), ["source", "board_id"]).where(in_run).groupBy(
        "source", "board_id", "end_ordinal", "last_kept_hit"
    ).agg(F.max("first_miss_at").alias("ended_at"))
    return ended.select("source", "board_id", "end_ordinal", "last_kept_hit", "ended_at")
