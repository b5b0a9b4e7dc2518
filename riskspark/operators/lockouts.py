"""Replay of sign-in attempts with account lockout.

Failed passwords in a row lock an account for a while; its first attempt after that starts
afresh. Each attempt therefore depends on all earlier ones of its account, and one account
under attack can receive most attempts. Accounts are replayed in ``seq`` order by a small
state machine, and a busy account is cut into stretches that tasks work on side by side:

1. Every stretch is summed up as a table of what it makes of each state that an account can
   enter it with.
2. Following these tables from stretch to stretch gives the state each one really begins
   with. This reads a few states per stretch, not its attempts.
3. All stretches, and the accounts that are not busy, are replayed from their known states.

A state is a pair: the count of failed passwords, and the end of the lock or ``OPEN``.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.timefmt import from_micros, micros
from riskspark.operators.access import login_outcomes

OPEN = -1  # not locked; times are microseconds since 1970 in the years of any log
STARTED, LOCKED_FROM_START = -1, -2  # counts that follow from an account's own stored count, and one more

WRONG, SUCCESS, BLOCKED, OTHER = range(4)  # what an attempt does to the count; BLOCKED only fails while locked
KINDS = {"wrong_password": WRONG, "success": SUCCESS, "no_role": BLOCKED}


@dataclass(frozen=True)
class LockoutRule:
    """``limit`` failed passwords in a row lock an account for ``minutes``."""

    limit: int = 5
    minutes: int = 30

    @property
    def length(self) -> int:
        return self.minutes * 60_000_000

    def step(self, state: tuple[int, int], at: int, kind: int) -> tuple[int, int]:
        """The state after one attempt."""
        count, until = state
        if until != OPEN and at >= until:
            count, until = 0, OPEN
        if until == OPEN:
            if kind == WRONG:
                count += 1
                until = at + self.length if count >= self.limit else OPEN
            elif kind == SUCCESS:
                count = 0
        return count, until

    def summarise(self, attempts: list[tuple[int, int]]) -> tuple[list, list]:
        """What a stretch of (time, kind) makes of each state that it may begin with.

        The first list holds the state at its end for every count below the limit, then for a
        stored count at or above it. The second holds, for an account that begins locked, the
        times at which the lock may end here and the state at the end of the stretch for each.
        """
        after = [(count, OPEN) for count in range(self.limit)] + [(STARTED, OPEN)]
        # attempts later than all attempts between here and them, nearest last; times as negatives ascend
        ends, results = [], []
        for at, kind in reversed(attempts):
            if kind == WRONG:
                until = at + self.length
                found = bisect_right(ends, -until) - 1
                locked = results[found] if found >= 0 else (self.limit, until)
                from_start = results[found] if found >= 0 else (LOCKED_FROM_START, until)
                after = [*after[1 : self.limit], locked, from_start]
            elif kind == SUCCESS:
                after = [after[0]] * (self.limit + 1)
            while ends and -ends[-1] <= at:
                ends.pop()
                results.pop()
            ends.append(-at)
            results.append(after[0])
        return after, [(-end, result) for end, result in zip(reversed(ends), reversed(results), strict=True)]

    def enter(self, state: tuple[int, int], after: list, unlocks: list) -> tuple[int, int]:
        """The state at the end of a summarised stretch that begins with ``state``."""
        count, until = state
        if until != OPEN:
            found = bisect_left(unlocks, until, key=lambda unlock: unlock[0])
            return unlocks[found][1] if found < len(unlocks) else state
        end, until = after[min(count, self.limit)]
        return {STARTED: count, LOCKED_FROM_START: count + 1}.get(end, end), until


def _by_key(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[bool, tuple]]:
    """Rows of sorted batches, each with whether its first ``n_keys`` values differ from the row before."""
    last = None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            yield row[:n_keys] != last, row
            last = row[:n_keys]


_STATE = "struct<count:long,until:long>"


def stretch_starts(attempts: DataFrame, rule: LockoutRule) -> DataFrame:
    """The state with which each stretch of the busy accounts begins.

    ``attempts`` has ``user_id``, ``stretch``, ``seq``, ``at``, ``kind`` and the ``stored``
    count; a stretch has a bounded number of attempts.
    """

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, key = [], None

        def done() -> pa.RecordBatch:
            after, unlocks = rule.summarise(rows)
            merged = [u for i, u in enumerate(unlocks) if i + 1 == len(unlocks) or u[1] != unlocks[i + 1][1]]
            flat = [[*key, [v for s in after for v in s], [v for at, s in merged for v in (at, *s)]]]
            return pa.RecordBatch.from_arrays([pa.array([row[i] for row in flat], kind) for i, kind in enumerate(
                [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())])],
                names=["user_id", "stretch", "stored", "after", "unlocks"])

        for new, (user_id, stretch, stored, _, at, kind) in _by_key(batches, 2):
            if new and rows:
                yield done()
                rows = []
            key = user_id, stretch, stored
            rows.append((at, kind))
        if rows:
            yield done()

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for new, (user_id, stretch, stored, after, unlocks) in _by_key(batches, 1):
            state = (stored, OPEN) if new else state
            yield pa.RecordBatch.from_pylist([{"user_id": user_id, "stretch": stretch, "count": state[0], "until": state[1]}])
            pairs = list(zip(after[::2], after[1::2], strict=True))
            state = rule.enter(state, pairs, [(at, (n, until)) for at, n, until in zip(*[iter(unlocks)] * 3, strict=True)])

    rows = attempts.select("user_id", "stretch", "stored", "seq", "at", "kind").repartition("user_id", "stretch")
    summed = rows.sortWithinPartitions("user_id", "stretch", "seq").mapInArrow(
        summaries, "user_id long, stretch long, stored long, after array<long>, unlocks array<long>")
    return summed.repartition("user_id").sortWithinPartitions("user_id", "stretch").mapInArrow(
        follow, "user_id long, stretch long, count long, until long")


def replay_attempts(attempts: DataFrame, rule: LockoutRule) -> DataFrame:
    """The state after every attempt; ``attempts`` also has the ``count`` and ``until`` its stretch begins with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, out = (0, OPEN), []
        for new, (_, _, count, until, seq, at, kind) in _by_key(batches, 2):
            before = (count, until) if new else state
            state = rule.step(before, at, kind)
            denied = before[1] != OPEN and at < before[1]
            out.append((seq, denied and kind != OTHER, *state))
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=["seq", "denied", "count", "until"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=["seq", "denied", "count", "until"])

    rows = attempts.select("user_id", "stretch", "count", "until", "seq", "at", "kind").repartition("user_id", "stretch")
    return rows.sortWithinPartitions("user_id", "stretch", "seq").mapInArrow(
        run, "seq long, denied boolean, count long, until long")


def login_lockouts(attempts: DataFrame, users: DataFrame, user_roles: DataFrame, roles: DataFrame,
                   rule: LockoutRule = LockoutRule(), stretch_attempts: int = 1 << 16) -> DataFrame:
    """Each attempt's outcome under the lockout rule, and its account's values after it.

    Outcomes are those of ``login_outcomes``, but ``locked`` replaces a failed password, a
    missing role and a success while the account is locked. Accounts stored as locked stay
    so. ``stretch_attempts`` is the width in ``seq`` of the stretches of a busy account, and
    the number of attempts that makes an account busy.
    """
    outcomes = login_outcomes(attempts, users, user_roles, roles).select("seq", "user_id", "outcome")
    accounts = users.select("user_id", F.coalesce("failed_login_count", F.lit(0)).cast("long").alias("stored"),
                            F.coalesce("account_locked", F.lit(False)).alias("barred"))
    kind = F.lit(OTHER)
    for name, value in KINDS.items():
        kind = F.when(F.col("outcome") == name, value).otherwise(kind)
    known = (outcomes.where("user_id is not null").join(accounts, "user_id")
             .join(attempts.select("seq", micros("requested_at").alias("at")), "seq").withColumn("kind", kind.cast("long")))

    open_accounts = known.where("not barred")
    # at most one account in stretch_attempts attempts is busy, so this side stays small
    busy = open_accounts.groupBy("user_id").agg(F.count("*").alias("n")).where(F.col("n") > stretch_attempts)
    marked = open_accounts.join(F.broadcast(busy), "user_id", "left").withColumn(
        "stretch", F.when(F.col("n").isNull(), -1).otherwise(F.floor(F.col("seq") / stretch_attempts)).cast("long"))
    starts = stretch_starts(marked.where("stretch >= 0"), rule)
    begun = marked.join(starts, ["user_id", "stretch"], "left").withColumns(
        {"count": F.coalesce("count", "stored"), "until": F.coalesce("until", F.lit(OPEN))})
    states = replay_attempts(begun, rule).unionByName(known.where("barred").select(
        "seq", (F.col("kind") != OTHER).alias("denied"), F.col("stored").alias("count"), F.lit(OPEN).cast("long").alias("until")))
    return outcomes.join(states, "seq", "left").select(
        "seq", "user_id", F.when(F.col("denied"), F.lit("locked")).otherwise(F.col("outcome")).alias("outcome"),
        F.col("count").cast("int").alias("failed_count"),
        F.when(F.col("until") != OPEN, from_micros(F.col("until"))).alias("locked_until"))
