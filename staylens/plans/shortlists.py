"""Per-key top-k lists, maintained incrementally as entries are inserted and deleted.

Each list is stored as one row: the top `k` entries plus up to `reserve` extra candidates. A
truncated list also stores a cutoff, `fence`: the sort key at and beyond which entries are not
tracked. A refresh rewrites only the affected lists, and recomputes a list from all entries only
if it is truncated and has fewer than `k` entries left.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import join_lookup, keep_matching, union_by_name
from staylens.operators.ordering import top_k
from staylens.sources.scratch import materialise
from staylens.sources.warehouse import Draft


def entry(sort_value: Column, *payload_columns: str) -> Column:
    """Build an `entry` struct for a listing, ordered by ascending `sort_value` and then by id."""
    sort_key = F.struct(sort_value.cast("double").alias("demerit"), "id")
    return F.struct(sort_key.alias("place"), *payload_columns).alias("entry")


@dataclass(frozen=True)
class TopKCandidates:
    """Top-k candidate lists, grouped by `keys` and stored in `table`."""

    table: str
    keys: Sequence[str]
    k: int
    reserve: int

    def create(self, draft: Draft, entries: DataFrame) -> DataFrame:
        """Build, write and return the lists from rows with the key columns and an `entry`."""
        return draft.write(
            self.table, self._cut(entries).sortWithinPartitions(*self.keys)
        )

    def refresh(
        self,
        draft: Draft,
        changes: DataFrame,
        load_all_entries: Callable[[], DataFrame],
    ) -> DataFrame:
        """Apply inserts and deletes, marked by `sign`. Return affected lists with `old_entries`."""
        stored = draft.read_keys(self.table, changes, self.keys)
        affected_keys = changes.select(*self.keys).distinct()
        old_lists = materialise(join_lookup(affected_keys, stored, self.keys, "left"))
        existing_entries = old_lists.select(
            *self.keys, F.explode("entries").alias("entry"), F.lit(1).alias("sign")
        )
        changes_with_cutoff = join_lookup(changes, old_lists.drop("entries"), self.keys)
        signed_entries = union_by_name(
            existing_entries,
            changes_with_cutoff.where("fence IS NULL OR entry.place < fence"),
        )
        net_counts = signed_entries.groupBy(*self.keys, "entry").agg(
            F.sum("sign").alias("balance")
        )
        previous_state = old_lists.withColumnsRenamed(
            {"entries": "old_entries", "fence": "old_fence"}
        )
        lists = self._store(draft, previous_state, net_counts.where("balance > 0"))
        needs_rebuild = F.isnotnull("fence") & (
            F.zeroifnull(F.array_size("entries")) < self.k
        )
        to_rebuild = lists.where(needs_rebuild).drop("entries", "fence")
        if to_rebuild.isEmpty():
            return lists
        without_cutoff = to_rebuild.withColumn("old_fence", F.lit(None))
        rebuilt = self._store(
            draft,
            without_cutoff,
            keep_matching(load_all_entries(), to_rebuild, self.keys),
        )
        return union_by_name(lists.where(~needs_rebuild), rebuilt)

    def leaders(self, lists: DataFrame) -> DataFrame:
        """Return one row per top-k entry, with its keys, `rank`, `id` and payload columns."""
        ranked = lists.select(*self.keys, F.posexplode(F.slice("entries", 1, self.k)))
        rank = (F.col("pos") + 1).cast("bigint").alias("rank")
        return ranked.select(*self.keys, rank, "col.place.id", "col.*").drop("place")

    def changed_leaders(self, affected_lists: DataFrame) -> DataFrame:
        """Return `leaders` for lists whose top k changed, plus ids that dropped out with null rank."""
        new_top_k, old_top_k = (
            F.slice(name, 1, self.k) for name in ("entries", "old_entries")
        )
        changed = affected_lists.where(~new_top_k.eqNullSafe(old_top_k))
        dropped_ids = F.array_except(
            old_top_k["place"]["id"], F.coalesce(new_top_k["place"]["id"], F.array())
        )
        return union_by_name(
            self.leaders(changed),
            changed.select(*self.keys, F.explode(dropped_ids).alias("id")),
        )

    def _store(
        self, draft: Draft, previous_state: DataFrame, entries: DataFrame
    ) -> DataFrame:
        lists = join_lookup(previous_state, self._cut(entries), self.keys, "left")
        lists = lists.withColumn("fence", F.coalesce("fence", "old_fence")).drop(
            "old_fence"
        )
        return draft.upsert(self.table, lists, self.keys, delete=F.isnull("entries"))

    def _cut(self, entries: DataFrame) -> DataFrame:
        capacity = self.k + self.reserve
        sorted_entries = F.sort_array(F.collect_list("entry"))
        return (
            top_k(entries, self.keys, ["entry.place"], capacity + 1)
            .groupBy(*self.keys)
            .agg(
                F.slice(sorted_entries, 1, capacity).alias("entries"),
                F.get(sorted_entries, capacity)["place"].alias("fence"),
            )
        )
