"""Round loops for iterative graph jobs.

A round turns the state DataFrame of the previous round into a new one that carries a
boolean ``changed`` column.  After each round the state is persisted, which also cuts the
lineage so plans do not grow with the round count:

* :class:`CheckpointRounds` writes each round under ``spark.checkpoint.dir`` and removes the one
  before, which nothing reads any more;
* :class:`SavedRounds` writes every round as Parquet under a caller's folder together
  with its round number, and resumes from the last completely saved round after a stop.
  Each attempt at a round writes to a new folder and a round counts as saved only once a
  marker is written after the data commit, so a round is never applied twice and a
  half-written attempt is never read.

The only data the driver sees is one changed-row count per round.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, list_children, path_exists, read_marker, remove_folder, stored, write_marker


class CheckpointRounds:
    """Persist the last round of one run; nothing to resume from."""

    def __init__(self, spark: SparkSession):
        checkpoint_root(spark)
        self._last: str | None = None

    def resume(self) -> tuple[int, DataFrame, int] | None:
        return None

    def save(self, round_no: int, state: DataFrame, last_change: int) -> DataFrame:
        saved, folder = stored(state, "rounds")
        if round_no and self._last:
            remove_folder(state.sparkSession, self._last)
        self._last = folder
        return saved

    def changed(self, state: DataFrame) -> int:
        return state.where(F.col("changed")).count()


class SavedRounds:
    """Persist each round under ``base/round=NNNNNN/<attempt>``; resume from the last one."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self._counts: dict[int, int] = {}

    def _round_dir(self, round_no: int) -> str:
        return f"{self.base}/round={round_no:06d}"

    def _complete_attempt(self, round_no: int) -> str | None:
        folder = self._round_dir(round_no)
        for attempt in list_children(self.spark, folder):
            if attempt.endswith(".done"):
                return f"{folder}/{attempt[: -len('.done')]}"
        return None

    def resume(self) -> tuple[int, DataFrame, int] | None:
        rounds = []
        for name in list_children(self.spark, self.base):
            if name.startswith("round="):
                rounds.append(int(name.split("=", 1)[1]))
        for round_no in sorted(rounds, reverse=True):
            attempt = self._complete_attempt(round_no)
            if attempt is not None:
                meta = read_marker(self.spark, attempt + ".done") or "0 0"
                changed, last_change = (int(x) for x in meta.split())
                self._counts[round_no] = changed
                return round_no, self.spark.read.parquet(attempt), last_change
        return None

    def save(self, round_no: int, state: DataFrame, last_change: int) -> DataFrame:
        attempt = f"{self._round_dir(round_no)}/{uuid.uuid4().hex}"
        state.write.parquet(attempt)
        saved = self.spark.read.parquet(attempt)
        changed = saved.where(F.col("changed")).count()
        if changed > 0:
            last_change = round_no
        write_marker(self.spark, attempt + ".done", f"{changed} {last_change}")
        self._counts[round_no] = changed
        return saved

    def changed(self, state: DataFrame) -> int:
        return state.where(F.col("changed")).count()

    def is_saved(self, round_no: int) -> bool:
        return self._complete_attempt(round_no) is not None and path_exists(self.spark, self.base)


@dataclass
class RoundResult:
    state: DataFrame
    rounds_run: int
    last_change: int


class RoundLimitExceeded(RuntimeError):
    """Raised when a run to the fixed point still changes at its safety limit."""


def run_rounds(
    initial: Callable[[], DataFrame],
    step: Callable[[DataFrame, int], DataFrame],
    *,
    max_rounds: int | None,
    store: CheckpointRounds | SavedRounds,
    guard: Callable[[], int] | None = None,
    guard_message: str = "still changing at the round limit",
    stop_after: int | None = None,
    guard_raises: bool = True,
    release: Callable[[], None] | None = None,
) -> RoundResult:
    """Run ``step`` for ``max_rounds`` rounds, or until a round changes nothing.

    A bounded run also stops early once nothing changes, since later rounds would leave
    the state as it is.  When running to the fixed point, ``guard`` returns the round at
    which a still-changing state is an error (or, with ``guard_raises=False``, where the
    run stops and leaves the still-changing rows marked).  ``stop_after`` ends the run after that
    round as if the job had been stopped (used to exercise restarts).  ``release`` is called at
    the end, also after an error, to give up what the rounds kept cached.
    """
    try:
        return _rounds(initial, step, max_rounds, store, guard, guard_message, stop_after, guard_raises)
    finally:
        if release is not None:
            release()


def _rounds(initial, step, max_rounds, store, guard, guard_message, stop_after, guard_raises) -> RoundResult:
    resumed = store.resume()
    if resumed is None:
        state = store.save(0, initial(), 0)
        done, last_change = 0, 0
        changed = store.changed(state)
    else:
        done, state, last_change = resumed
        changed = store.changed(state)
    limit: int | None = None
    while changed > 0 and (max_rounds is None or done < max_rounds):
        if stop_after is not None and done >= stop_after:
            break
        round_no = done + 1
        state = store.save(round_no, step(state, round_no), last_change)
        changed = store.changed(state)
        if changed > 0:
            last_change = round_no
        done = round_no
        if max_rounds is None and changed > 0 and guard is not None:
            if limit is None and round_no >= 32:
                limit = guard()
            if limit is not None and round_no >= limit:
                if guard_raises:
                    raise RoundLimitExceeded(f"{guard_message} (round {round_no})")
                break
    return RoundResult(state=state, rounds_run=done, last_change=last_change)
