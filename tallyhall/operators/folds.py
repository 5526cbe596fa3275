"""Running each key's steps in order when every step depends on the state before it."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    element_at,
    floor,
    inline,
    lit,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhall.operators.merge import anti_join, semi_join, upsert
from tallyhall.operators.ordering import add_row_number_per_key
from tallyhall.operators.ranking import first_per_group
from tallyhall.settings import FOLD_CHUNK_STEPS
from tallyhall.sources.scratch import materialize

# Tasks carry their own copy of the code, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How often the chunks of a hot key are folded again from better guesses.
_GUESSES = 3

# The rows that a walk turns into Python values at a time.
_WALK_ROWS = 64


@dataclass(frozen=True)
class OrderedFold:
    """A fold of `advance(state, step)` over the steps of every key, by ascending `order`.

    Steps are folded in chunks of bounded size, and an ordinary key has just one. The chunks of
    a hot key are folded side by side from guessed states, then again wherever a guess proves
    wrong. That soon ends if the state forgets its distant past, as it does at a floor or a reset.
    A key whose guesses keep failing is finished in one walk over its chunks by `advance_value`,
    which is the same rule for Python values.
    """

    key: str
    order: Sequence[str]
    advance: Callable[[Column, Column], Column]
    advance_value: Callable[[Any, dict], Any]

    def most_steps(self, steps: DataFrame) -> int:
        """The number of steps of the busiest key."""
        return steps.groupBy(self.key).count().agg(F.max("count")).first()[0] or 0

    def run(
        self, starts: DataFrame, steps: DataFrame, most_steps: int | None = None
    ) -> DataFrame:
        """Fold `steps` and return the chunks, to be read with `finals` and `trail`.

        `starts` has the key and its `state`; any other key starts from null. Keys must not be
        null. `most_steps` saves a job if an upper bound for it is known.
        """
        chunk_steps = FOLD_CHUNK_STEPS.of(steps.sparkSession)
        is_split = (
            self.most_steps(steps) if most_steps is None else most_steps
        ) > chunk_steps
        payload = [
            name for name in steps.columns if name not in (self.key, *self.order)
        ]
        chunk = lit(0)
        if is_split:
            steps = add_row_number_per_key(steps, self.key, self.order, "_step_no")
            chunk = floor((col("_step_no") - 1) / chunk_steps)
        placed = steps.select(
            self.key, chunk.alias("chunk"), struct(*self.order, *payload).alias("step")
        )
        openings = starts.select(
            self.key, lit(0).alias("chunk"), col("state").alias("entry")
        )
        chunks = (
            placed.unionByName(openings, allowMissingColumns=True)
            .groupBy(self.key, "chunk")
            .agg(
                sort_array(collect_list("step")).alias("steps"),
                F.max("entry").alias("entry"),
            )
        )
        chunks = materialize(self._with_exit(chunks), "folded")
        return (
            self._settle(chunks)
            if is_split
            else chunks.withColumn("is_last", lit(True))
        )

    def finals(self, chunks: DataFrame) -> DataFrame:
        """Each key and its `state` after all of its steps."""
        return chunks.where("is_last").select(self.key, col("exit").alias("state"))

    def trail(self, chunks: DataFrame) -> DataFrame:
        """Every step with the states `before` and `after` it."""
        states = aggregate(
            "steps",
            array("entry"),
            lambda seen, step: array_append(
                seen, self.advance(element_at(seen, -1), step)
            ),
        )
        count = size("steps")
        moves = arrays_zip(
            col("steps").alias("step"),
            F.slice("states", 1, count).alias("before"),
            F.slice("states", 2, count).alias("after"),
        )
        rows = chunks.withColumn("states", states).select(self.key, inline(moves))
        return rows.select(self.key, "step.*", "before", "after")

    def _with_exit(self, chunks: DataFrame) -> DataFrame:
        return chunks.withColumn("exit", aggregate("steps", "entry", self.advance))

    def _settle(self, chunks: DataFrame) -> DataFrame:
        """Give each chunk the exit state of its predecessor as its entry state."""
        ids = [self.key, "chunk"]
        split = chunks.where("chunk = 1")
        hot = materialize(semi_join(chunks, split, [self.key]), "hot-chunks")
        steps = hot.select(*ids, "steps")
        states = self._agreeing(steps, hot.drop("steps"))
        followed = states.selectExpr(self.key, "chunk - 1 AS chunk", "false AS is_last")
        settled = steps.join(states.join(followed, ids, "left"), ids)
        whole = anti_join(chunks, split, [self.key])
        return settled.unionByName(whole, allowMissingColumns=True).fillna(
            True, "is_last"
        )

    def _agreeing(self, steps: DataFrame, states: DataFrame) -> DataFrame:
        ids = [self.key, "chunk"]
        for attempt in range(_GUESSES + 1):
            handed = states.selectExpr(self.key, "chunk + 1 AS chunk", "exit AS handed")
            stale = states.join(handed, ids).where("entry IS DISTINCT FROM handed")
            if stale.isEmpty():
                break
            if attempt == 0:
                # A state that never changes again would otherwise spread by one chunk per pass.
                known = first_per_group(stale, [self.key], ["chunk"])
                known = known.selectExpr(self.key, "chunk AS first_stale", "handed")
                stale = states.join(known, self.key).where("chunk >= first_stale")
            if attempt < _GUESSES:
                redone = self._with_exit(
                    steps.join(stale.selectExpr(*ids, "handed AS entry"), ids)
                )
            else:
                unsettled = steps.join(semi_join(states, stale, [self.key]), ids)
                redone = self._walked(unsettled, states.schema)
            states = materialize(
                upsert(states, redone.drop("steps"), ids), "fold-states"
            )
        return states

    def _walked(self, chunks: DataFrame, schema: StructType) -> DataFrame:
        advance = self.advance_value

        def carry(own: Iterable[dict]) -> Iterator[dict]:
            state = None
            for chunk in own:
                entry = state = state if chunk["chunk"] else chunk["entry"]
                for step in chunk.pop("steps"):
                    state = advance(state, step)
                yield chunk | {"entry": entry, "exit": state}

        return walk(chunks, self.key, ["chunk"], carry, schema)


def walk(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    visit: Callable[[Iterable[dict]], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """The rows that `visit` gives for each key's rows, which reach it as a stream in order."""
    arrow_schema = to_arrow_schema(schema)

    def walk_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            b.slice(at, _WALK_ROWS)
            for b in batches
            for at in range(0, len(b), _WALK_ROWS)
        )
        values = (row for part in parts for row in part.to_pylist())
        results = (
            row for _, own in groupby(values, itemgetter(key)) for row in visit(own)
        )
        while some := list(islice(results, 10_000)):
            yield pa.RecordBatch.from_pylist(some, arrow_schema)

    return (
        rows.repartition(key)
        .sortWithinPartitions(key, *order)
        .mapInArrow(walk_task, schema)
    )
