"""Single-source shortest paths as synchronous rounds of join and aggregate.

A round is one relaxation of every edge leaving a vertex whose row changed in
the previous round: each such ``u`` offers ``(d(u) + w, hops(u) + 1, u)`` to
the head ``v`` of each edge, and every vertex keeps the least of its own row
and its offers, compared as ``(distance, hops, prev)``. After ``k`` rounds a
vertex holds the cheapest walk of at most ``k`` edges from the source, with
ties going to the fewest edges and then to the smallest predecessor.

Only changed rows send offers. A row that did not change has already offered
its value to every neighbour, and a neighbour's row only ever decreases, so
sending it again can never win; the result is the same as relaxing every edge
each round while the join shrinks to the frontier.

The state is a base and a log of the rows that changed since. A round reads
both but writes only the rows that it changes; the log is folded into the base
now and then, and copies that nothing reads any more are deleted.

Sums are 64-bit; an unreached vertex has no row (or NULL distance in the
public state shape), never a sentinel value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.edges import EdgeLayout, layout_edges, pinned_plan
from edgeloom.operators.pointers import climb
from edgeloom.session import RoundStore, spread

if TYPE_CHECKING:
    from edgeloom.operators.searches import SharedPaths


class NegativeCycleError(RuntimeError):
    """Raised when rows still change in the round that proves a negative cycle, or when predecessors form a circle.

    In the second case ``state`` is the path state that holds the circle.
    """

    state: DataFrame | None = None


class RoundLimitError(RuntimeError):
    """Raised when a run to convergence exhausts its round budget."""


@dataclass
class PathRun:
    """Outcome of a path run: final state plus per-round progress."""

    state: DataFrame
    progress: list[dict] = field(default_factory=list)
    unsettled: DataFrame | None = None

    @property
    def rounds(self) -> int:
        return len(self.progress)


def _best(distance: Column, hops: Column, prev: Column, payload: dict[str, Column]) -> Column:
    fields = [distance.alias("distance"), hops.alias("hops"), prev.alias("prev")]
    fields += [col.alias(name) for name, col in payload.items()]
    return F.struct(*fields)


def _packed(state: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Public state shape -> internal shape with one comparable struct. Distances are 64-bit unless they come as decimals."""
    distance = F.col("distance") if dict(state.dtypes)["distance"].startswith("decimal") else F.col("distance").cast("long")
    # a renamed id would hide from Spark that the rows are partitioned on it
    number = F.col("id") if dict(state.dtypes)["id"] == "bigint" else F.col("id").cast("long").alias("id")
    return state.select(
        *keys,
        number,
        _best(
            distance,
            F.col("hops").cast("int"),
            F.col("prev").cast("long"),
            {name: F.col(name) for name in payload},
        ).alias("best"),
    )


def _unpacked(state: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    return state.select(
        *keys,
        "id",
        F.col("best.distance").alias("distance"),
        F.col("best.hops").alias("hops"),
        F.col("best.prev").alias("prev"),
        *[F.col(f"best.{name}").alias(name) for name in payload],
    )


def _offers_packed(joined: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    return joined.select(
        *keys,
        F.col("dst").alias("id"),
        _best(
            F.col("distance") + F.col("weight"),
            F.col("hops") + F.lit(1),
            F.col("id"),
            {name: F.col(name) for name in payload},
        ).alias("best"),
    )


def _least(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys, "id").agg(F.min("best").alias("best"))


# ---------------------------------------------------------------------------
# Single steps, in the public state shape (id, distance, hops, prev)
# ---------------------------------------------------------------------------


def init_distances(edges: DataFrame, source: int | None) -> DataFrame:
    """One row per vertex with out-edges; only the source is reached.

    The source starts at distance 0 with itself as predecessor. If it has no
    out-edge every row stays unreached, so the run reaches nothing.
    """
    src = F.lit(source).cast("long")
    is_source = F.col("id") == src
    return (
        edges.select(F.col("src").alias("id"))
        .distinct()
        .select(
            "id",
            F.when(is_source, F.lit(0).cast("long")).alias("distance"),
            F.when(is_source, F.lit(0)).alias("hops"),
            F.when(is_source, src).alias("prev"),
        )
    )


def source_state(edges: DataFrame, source: int | None) -> DataFrame:
    """The reached rows of :func:`init_distances`: the source, if it has an out-edge."""
    src = F.lit(source).cast("long")
    return (
        edges.where(F.col("src") == src)
        .select(F.col("src").alias("id"))
        .limit(1)
        .select(
            "id",
            F.lit(0).cast("long").alias("distance"),
            F.lit(0).alias("hops"),
            F.col("id").alias("prev"),
        )
    )


def relax_edges(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Offers along every edge from a reached vertex: (id=v, d(u)+w, hops+1, prev=u)."""
    reached = state.where(F.col("distance").isNotNull()).select("id", "distance", "hops")
    return spread(reached).join(edges, F.col("id") == F.col("src"), "inner").select(
        F.col("dst").alias("id"),
        (F.col("distance") + F.col("weight")).alias("distance"),
        (F.col("hops") + F.lit(1)).alias("hops"),
        F.col("src").alias("prev"),
    )


def best_candidates(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per vertex, the least (distance, hops, prev) of its row and its offers.

    Unreached rows and offers never beat a reached value; newly offered
    vertices join the state. Returns reached rows only.
    """
    rows = state.where(F.col("distance").isNotNull()).unionByName(
        candidates.select("id", "distance", "hops", "prev")
    )
    return _unpacked(_least(_packed(rows, (), ()), ()), (), ())


def reachable(state: DataFrame) -> DataFrame:
    """Drop unreached rows and project to the result shape (id, distance, prev)."""
    return state.where(F.col("distance").isNotNull()).select("id", "distance", "prev")


# ---------------------------------------------------------------------------
# The round loop
# ---------------------------------------------------------------------------


#: Rounds after which the vertices are counted, to tell a negative cycle from a long path.
LONG_RUN = 50
#: Tables of changed rows after which they are folded into the base.
LOG_TABLES = 12
#: Offers that one task may hold in memory to look up their vertices' rows; more are sorted instead.
HELD_OFFERS = 500_000
#: Rows of hot sources that may be broadcast.
BROADCAST_ROWS = 1_000_000
#: Stands for "no bound" within a run, since a NULL key equals no other.
UNBOUNDED = 2_147_483_647


class VertexState:
    """The least row of each vertex, as a base and the rows that later rounds changed.

    All tables are hash-partitioned on the vertex, so neither looking rows up
    nor folding them needs a shuffle. They hold plain columns, which are read
    from memory in whole batches, and only rows that meet an offer are compared.
    """

    def __init__(self, store: RoundStore, rows: DataFrame, keys: Sequence[str], shared: SharedPaths | None = None):
        self.store, self.keys, self.shared = store, keys, shared
        self.values = rows.schema["best"].dataType.names
        base, found = store.keep(rows.select(*keys, "id", "best.*"), [F.count(F.lit(1)).alias("rows"), F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")])
        self.tables, self.unused = [store.cache(base)], []
        self.reached, self.total, self.logged = int(found["rows"]), found["total"] or 0, 0

    def packed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.keys, "id", F.struct(*self.values).alias("best"))

    def rows(self) -> DataFrame:
        """All rows of all tables; a vertex that changed has several."""
        rows = self.tables[0]
        for table in self.tables[1:]:
            rows = rows.unionByName(table.select(*self.keys, "id", *self.values))
        return rows

    def least(self) -> DataFrame:
        return _least(self.packed(self.rows()), self.keys)

    def change(self, offers: DataFrame, hold: bool, metrics: list) -> tuple[DataFrame, dict]:
        """Log the ``offers`` that are less than their vertex's row; returns them and what was counted over them.

        With shared paths only those count that are nearer than before: another predecessor alone changes no offer.
        """
        method = "shuffle_hash" if hold else "merge"
        known = self.rows().select(*self.keys, "id", *[F.col(name).alias(f"known_{name}") for name in self.values])
        if self.shared is not None:
            offers = self.shared.better(offers, method)
        matched = offers.hint(method).join(known, [*self.keys, "id"], "left")
        row = F.when(F.col("known_distance").isNotNull(), F.struct(*[F.col(f"known_{name}").alias(name) for name in self.values]))
        before = F.min(row) if self.shared is None else F.coalesce(F.min(row), F.min("shared"))
        judged = matched.groupBy(*self.keys, "id").agg(F.min("best").alias("best"), before.alias("known"))
        less = judged.where(F.col("known").isNull() | (F.col("best") < F.col("known")))
        extra = []
        if self.shared is not None:
            nearer = F.struct("best.distance", "best.hops") < F.struct("known.distance", "known.hops")
            extra = [(F.col("known").isNull() | nearer).alias("nearer")]
            metrics = [F.count_if("nearer").alias("active"), F.count_if("nearer").alias("endless")]
        less = less.select(*self.keys, "id", "best.*", F.col("known.distance").alias("known"), *extra)
        saved = F.col("distance").cast("decimal(38,0)") - F.coalesce("known", F.lit(0))
        changed, found = self.store.keep(less, [F.count(F.lit(1)).alias("improved"), F.count_if(F.col("known").isNull()).alias("new"), F.sum(saved).alias("saved"), *metrics])
        self.tables.append(self.store.cache(changed))
        self.reached, self.total, self.logged = self.reached + found["new"], self.total + (found["saved"] or 0), self.logged + found["improved"]
        self.release()
        if len(self.tables) > LOG_TABLES or self.logged > 2 * self.reached:
            self.fold()
        sending = changed if self.shared is None else changed.where("nearer")
        return sending.select(*self.keys, "id", *self.values), found

    def fold(self) -> DataFrame:
        """Make one base of all tables. The old ones stay until the next change, whose offers still read the last."""
        if len(self.tables) > 1:
            self.unused += self.tables
            self.tables, self.logged = [self.store.cache(self.store.keep(self.least().select(*self.keys, "id", "best.*"))[0])], 0
        return self.tables[0]

    def release(self) -> None:
        for table in self.unused:
            self.store.drop(table)
        self.unused = []


def run_rounds(
    spark: SparkSession,
    edges: DataFrame,
    start: DataFrame,
    *,
    max_rounds: int | None = None,
    fail_round: int | Callable[[], int] | None = None,
    keys: Sequence[str] = (),
    payload: Sequence[str] = (),
    bound: str | None = None,
    hot_limit: int | None = None,
    on_round: Callable[[int, DataFrame], None] | None = None,
    round_limit: int | None = None,
    first: DataFrame | None = None,
    from_source: bool = False,
    shared: SharedPaths | None = None,
    keep_unsettled: bool = False,
    targets: DataFrame | None = None,
    layout: EdgeLayout | None = None,
) -> PathRun:
    """Run path rounds from ``start`` until nothing changes or ``max_rounds``.

    ``start`` holds reached rows: ``keys``, ``id``, ``distance``, ``hops``,
    ``prev`` and ``payload`` columns. Every start row sends offers in round 1,
    or only those whose ids are in ``first``.
    ``keys`` run independent searches side by side (one per key value), and
    ``payload`` columns travel with the winning offer. ``bound`` names an
    integer key column limiting the rounds of each search (NULL: unbounded).

    ``fail_round`` is the round number in which any change proves a negative
    cycle (the vertex count for a single search); it may be a callable so the
    count is only computed when a run gets that far. ``on_round`` receives
    each round's state in the public shape, for saving snapshots. A run that
    isn't done after ``round_limit`` rounds fails with :class:`RoundLimitError`.

    With ``from_source`` the start rows are sources that nothing led to yet. Then
    a circle of predecessors proves a negative cycle, which a run over negative
    weights looks for after 8, 16, 32... rounds, long before ``fail_round``.

    With ``shared`` paths a vertex has a row to beat before its search finds it,
    and the result holds only better ones. ``keep_unsettled`` also returns the
    rows that the last round changed, which have sent no offers yet.

    With ``targets`` (``id``) only their rows have to be right, so the search
    ends where it is farther than all of them, unless weights are negative.
    ``layout`` holds ``edges`` laid out before, for several runs, and is kept.
    """
    if max_rounds is not None and max_rounds < 0:
        raise ValueError("max_rounds must be >= 0")
    keys = tuple(keys)
    payload = tuple(payload)
    with pinned_plan(spark):
        own = layout or layout_edges(spark, edges, ("weight",), hot_limit=hot_limit)
        store = RoundStore()
        try:
            return _loop(spark, own, store, start, max_rounds, fail_round, keys, payload, bound, on_round, round_limit, first, from_source, shared, keep_unsettled, targets)
        finally:
            store.release()
            if layout is None:
                own.release()


def _loop(spark, layout: EdgeLayout, store: RoundStore, start, max_rounds, fail_round, keys, payload, bound, on_round, round_limit, first, from_source, shared, keep_unsettled, targets) -> PathRun:
    parts = layout.partitions
    # Resolve repeated start rows to one per vertex. The state never moves: only offers are
    # shuffled, and with run keys the changed rows, which meet the edges by vertex.
    if bound is not None:
        start = start.withColumn(bound, F.coalesce(F.col(bound).cast("int"), F.lit(UNBOUNDED)))
    plain = [*keys, "id", "distance", "hops", "prev", *payload]
    public = lambda rows: rows.select(*plain) if bound is None else rows.select(*plain).withColumn(bound, F.nullif(bound, F.lit(UNBOUNDED)))
    packed = _packed(start, keys, payload).repartition(parts, *keys, "id")
    state = VertexState(store, packed.groupBy(*keys, "id").agg(F.min("best").alias("best")), keys, shared)
    changed, changed_rows = state.tables[0], state.reached
    if first is not None:
        changed = changed.join(first.select("id").distinct(), "id", "left_semi")
    progress: list[dict] = []
    wanted = targets.count() if targets is not None and not layout.any_negative else 0
    fail_at = None
    round_no = 0
    active = True
    going_on, endless = F.lit(True), F.lit(True)
    while active and (max_rounds is None or round_no < max_rounds):
        round_no += 1
        if bound is not None:
            changed = changed.where(F.col(bound) >= round_no)
            going_on = F.col(bound) > round_no
            endless = F.col(bound) == UNBOUNDED
        joined = layout.join_state(changed, broadcast_hot=not keys or changed_rows <= BROADCAST_ROWS)
        offers = _least(_offers_packed(joined, keys, payload), keys)
        hold = changed_rows * layout.edge_count <= HELD_OFFERS * parts * max(layout.source_count, 1)
        changed, metrics = state.change(offers, hold, [F.count_if(going_on).alias("active"), F.count_if(endless).alias("endless")])
        changed_rows = int(metrics["improved"])
        progress.append({"round": round_no, "reached": state.reached, "improved": changed_rows, "total_distance": state.total})
        if on_round is not None:
            on_round(round_no, public(_unpacked(state.least(), keys, payload)))
        if metrics["endless"] > 0 and layout.any_negative:
            # Only searches without a bound have to end by themselves. N is
            # counted once a run is long, or as long as its reached set is large.
            if from_source and not keys and round_no >= 8 and round_no & (round_no - 1) == 0:
                now = public(_unpacked(state.least(), keys, payload))
                circle = predecessor_circles(now).first()
                if circle:
                    error = NegativeCycleError(f"vertex {circle['id']} is on a negative cycle")
                    error.state = now
                    raise error
            if fail_round is not None and fail_at is None and (not callable(fail_round) or round_no >= min(state.reached, LONG_RUN)):
                fail_at = fail_round() if callable(fail_round) else fail_round
            if fail_at is not None and round_no >= fail_at:
                raise NegativeCycleError(f"round {round_no} still changed {metrics['endless']} rows: negative cycle")
        active = int(metrics["active"]) > 0
        if active and wanted:
            found = state.rows().join(F.broadcast(targets), "id", "left_semi").groupBy("id").agg(F.min("distance").alias("distance"))
            known = found.agg(F.count("id").alias("rows"), F.max("distance").alias("farthest")).first()
            if known["rows"] == wanted:
                changed = changed.where(F.col("distance") <= known["farthest"])
                active = not changed.isEmpty()
        if active and round_limit is not None and round_no >= round_limit and (max_rounds is None or round_no < max_rounds):
            raise RoundLimitError(f"not done after {round_no} rounds")
    unsettled = public(store.keep(changed)[0]) if keep_unsettled else None
    final = state.fold()
    state.release()
    return PathRun(public(final), progress, unsettled)


def predecessor_circles(state: DataFrame) -> DataFrame:
    """(``id``) of the vertices whose predecessors lead back to them.

    In a run from a source a row is only replaced by a cheaper one, so the
    weights of such a circle sum to less than zero.
    """
    found = climb(state.select("id", F.when(F.col("hops") > 0, F.col("prev")).alias("up")))
    return found.where("open").select(F.col("top").alias("id")).distinct()


def shortest_paths(
    spark: SparkSession,
    edges: DataFrame,
    source: int | None,
    max_hops: int | None = None,
    *,
    hot_limit: int | None = None,
    round_limit: int | None = None,
) -> PathRun:
    """Paths from ``source``: ``max_hops`` rounds, or until converged when None.

    ``round_limit`` stops a run that takes more rounds, with :class:`RoundLimitError`.

    A converged run fails with :class:`NegativeCycleError` if round N (the
    vertex count) still changes a row.
    """
    from edgeloom.operators.graph import vertex_count

    start = source_state(edges, source)

    def count_vertices() -> int:
        return int(vertex_count(edges).first()["n"])

    fail = count_vertices if max_hops is None else None
    return run_rounds(spark, edges, start, max_rounds=max_hops, fail_round=fail, hot_limit=hot_limit, round_limit=round_limit, from_source=True)
