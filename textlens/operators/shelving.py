"""Build a vector index: write items to partitions (shelves), record cell metadata, and tune approximate search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit

from textlens.operators import matching
from textlens.operators.cells import CellTree, sample_vectors
from textlens.operators.dense import (
    extend_schema,
    from_numpy,
    pack_rows,
    to_numpy,
    unpack_rows,
)
from textlens.operators.matching import COPIES, Ranking
from textlens.operators.pruning import TIE_MARGIN, BoundingCones
from textlens.operators.quantization import ProductQuantizer, unit_rows
from textlens.operators.ranking import top_n
from textlens.runtime import materialize, broadcast_object, short_lived
from textlens.sources.index_folder import IndexFolder

TUNING_PROBES = 256

# Maximum shortlist size as a multiple of n, and the fraction of allowed misses (1 - recall) budgeted to the shortlist.
_MAX_SHORTLIST_SIZE = 32
_SHORTLIST_MISS_SHARE = 0.2


@dataclass(frozen=True)
class CellDirectory:
    """Metadata for non-empty cells, sorted by cell ID: their partitions, sizes and bounding cones.

    The number of cells is capped, so this fits in every worker's memory regardless of the item count.
    """

    homes: np.ndarray
    shelves: np.ndarray
    members: np.ndarray
    cones: BoundingCones
    quantizer: ProductQuantizer

    @classmethod
    def read(cls, folder: IndexFolder) -> CellDirectory:
        return cls.of(
            folder.read("cells").toArrow(), folder.read("codebooks").toArrow()
        )

    @classmethod
    def of(cls, cells: pa.Table, codebooks: pa.Table) -> CellDirectory:
        cells = cells.sort_by("home")
        cones = BoundingCones(
            to_numpy(cells["axis"]),
            *(cells[name].to_numpy() for name in BoundingCones._fields[1:]),
        )
        quantizer = ProductQuantizer.from_matrix(
            to_numpy(codebooks.sort_by("code")["entries"])
        )
        return cls(
            *(cells[name].to_numpy() for name in ("home", "shelf", "members")),
            cones,
            quantizer,
        )

    def shelf_sizes(self) -> np.ndarray:
        return np.bincount(self.shelves, self.members)

    def favourite(self, probes: pa.RecordBatch) -> np.ndarray:
        """Return a mask selecting the cell with the highest estimated score for each probe."""
        return self.cones.estimates(to_numpy(probes["vector"])).argmax(axis=1)[
            :, None
        ] == np.arange(len(self.homes))

    def contenders(self, probes: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the cells outside each probe's ``_seen`` partition whose score bound reaches its ``_floor``."""
        is_candidate = (
            self.cones.bounds(to_numpy(probes["vector"]))
            >= probes["_floor"].to_numpy()[:, None] - TIE_MARGIN
        )
        return is_candidate & (self.shelves != probes["_seen"].to_numpy()[:, None])

    def promising(self, probes: pa.RecordBatch, visits: int, n: int) -> np.ndarray:
        """Return a mask of each probe's top ``visits`` cells, adding more if they contain fewer than ``n`` items.

        A probe's misses affect all its duplicates, so ``visits`` is scaled by the square root of its frequency.
        """
        order = self.by_promise(to_numpy(probes["vector"]))
        is_within_budget = (
            np.arange(len(self.homes))
            < visits * np.sqrt(probes[COPIES].to_numpy())[:, None]
        )
        needs_more_items = (
            np.cumsum(self.members[order], axis=1) - self.members[order] < n
        )
        mask = np.zeros(order.shape, bool)
        np.put_along_axis(mask, order, is_within_budget | needs_more_items, axis=1)
        return mask

    def by_promise(self, probes: np.ndarray) -> np.ndarray:
        return np.argsort(-self.cones.estimates(probes), axis=1)

    def decode(self, items: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Reconstruct vectors from PQ codes. Norms are stored separately, as errors in them distort dot products most."""
        centroids = self.cones.axes[
            np.searchsorted(self.homes, items["_home"].to_numpy())
        ]
        directions, _ = unit_rows(
            centroids + self.quantizer.decode(unpack_rows(items["_code"], np.uint8))
        )
        return directions * items["_length"].to_numpy()[:, None]


def write_shelves(
    folder: IndexFolder, items: DataFrame, ranking: Ranking, shelf_rows: int
) -> tuple[DataFrame, CellDirectory]:
    """Write the ``items``, ``cells`` and ``codebooks`` tables. Return the reloaded items and the cell directory."""
    folder.settings.update(ranking=asdict(ranking), columns=items.columns)
    with short_lived(folder.spark):
        # Among items with identical vectors, only the first n in tie-break order can appear in any result.
        hashed = items.withColumn("_copy_of", matching.vector_fingerprint())
        candidates = materialize(
            top_n(hashed, ["_copy_of"], [ranking.tie_order()], ranking.n).select(
                items.columns
            )
        )
        count = candidates.count()
        sample = sample_vectors(candidates, count)
        tree = CellTree.fit(candidates, count, sample)
        quantizer = ProductQuantizer.fit(
            unit_rows(sample)[0] - tree.centres[tree.place(sample)] if count else sample
        )
        assigned = _assign_cells(candidates, tree, quantizer, shelf_rows).hint(
            "rebalance", "_shelf"
        )
        stored = folder.write(
            "items", assigned.sortWithinPartitions("_shelf", "_home"), "_shelf"
        )

    range_aggs = (
        agg_fn(column) for column in ("_cosine", "_length") for agg_fn in (F.min, F.max)
    )
    cell_stats = stored.groupBy("_home", "_shelf").agg(F.count("*"), *range_aggs)
    cells = cell_stats.toDF(
        "home", "shelf", "members", *BoundingCones._fields[1:]
    ).toArrow()
    cells = cells.append_column(
        "axis", from_numpy(tree.centres[cells["home"].to_numpy()])
    )
    entries = quantizer.to_matrix()
    codebooks = pa.table(
        {"code": np.arange(len(entries)), "entries": from_numpy(entries)}
    )
    for name, table in (("cells", cells), ("codebooks", codebooks)):
        folder.write(name, folder.spark.createDataFrame(table).coalesce(1))
    return stored, CellDirectory.of(cells, codebooks)


def tune(
    items: DataFrame,
    directory: CellDirectory,
    probes: DataFrame,
    ranking: Ranking,
    recall: float,
) -> dict[str, float]:
    """Return the smallest ``visits`` and ``shortlist`` that meet ``recall`` on a probe sample, and the recall achieved.

    Both settings are derived from where the sample's exact matches rank by cell and by quantized score.
    """
    sample = _sample_tuning_probes(probes)
    max_shortlist = ranking.n * _MAX_SHORTLIST_SIZE
    if not len(sample) or not len(directory.homes):
        return {
            "visits": len(directory.homes),
            "shortlist": max_shortlist,
            "recall": 1.0,
        }
    get_directory = broadcast_object(items.sparkSession, directory)
    id_col = ranking.item_id

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([id_col]).append_column(
                "vector", from_numpy(get_directory().decode(batch))
            )

    codes = items.select(id_col, "_home", "_length", "_code")
    decoded = codes.mapInArrow(
        decode, extend_schema(codes.select(id_col), "vector array<double>")
    )
    sample_df = items.sparkSession.createDataFrame(
        pa.table({"_probe": np.arange(len(sample)), "vector": sample["vector"]})
    )
    pq_matches = matching.broadcast_top_matches(
        sample_df, decoded, replace(ranking, n=max_shortlist)
    ).select("_probe", id_col, "rank")
    ground_truth = matching.broadcast_top_matches(
        sample_df, items.select(id_col, "_home", "vector"), ranking
    ).drop("rank", "score")
    matches = (
        ground_truth.join(pq_matches, ["_probe", id_col], "left")
        .fillna({"rank": max_shortlist + 1})
        .toArrow()
    )

    probe_ids = matches["_probe"].to_numpy()
    pq_ranks = matches["rank"].to_numpy()
    weights = sample["weight"].to_numpy()[probe_ids]
    cells = np.searchsorted(directory.homes, matches["_home"].to_numpy())
    cell_ranks = (
        np.argsort(directory.by_promise(to_numpy(sample["vector"])), axis=1)[
            probe_ids, cells
        ]
        + 1
    )
    required_visits = np.ceil(
        cell_ranks / np.sqrt(sample[COPIES].to_numpy()[probe_ids])
    )

    def find_cutoff(ranks: np.ndarray, quantile: float, max_rank: int) -> int:
        return int(
            min(
                np.quantile(ranks, quantile, weights=weights, method="inverted_cdf"),
                max_rank,
            )
        )

    shortlist = max(
        2 * ranking.n,
        find_cutoff(pq_ranks, 1 - (1 - recall) * _SHORTLIST_MISS_SHARE, max_shortlist),
    )
    required_visits[pq_ranks > shortlist] = len(directory.homes) + 1
    visits = find_cutoff(required_visits, recall, len(directory.homes))
    return {
        "visits": visits,
        "shortlist": shortlist,
        "recall": np.average(required_visits <= visits, weights=weights),
    }


def _sample_tuning_probes(probes: DataFrame) -> pa.Table:
    """Sample about :data:`TUNING_PROBES` vectors in proportion to their frequency, each with its sampling ``weight``."""
    copies = F.sum(COPIES) if COPIES in probes.columns else F.count("*")
    base_weight = max(1.0, (probes.agg(copies).first()[0] or 0) / TUNING_PROBES)
    # Count duplicates by fingerprint so that only the sampled vectors are shuffled.
    hashed = probes.withColumn("_copy_of", matching.vector_fingerprint())
    sample_key = (col("_copy_of.high") / 2.0**64 + 0.5) / col(COPIES)
    counts = (
        hashed.groupBy("_copy_of")
        .agg(copies.alias(COPIES))
        .filter(sample_key <= 1 / base_weight)
    )
    sampled_counts = broadcast(counts.orderBy(sample_key).limit(2 * TUNING_PROBES))
    sample = (
        hashed.select("_copy_of", "vector")
        .join(sampled_counts, "_copy_of")
        .dropDuplicates(["_copy_of"])
    )
    weighted = sample.select(
        "vector",
        COPIES,
        greatest(COPIES, lit(base_weight)).alias("weight"),
        sample_key.alias("draw"),
    )
    return weighted.toArrow().sort_by("draw")


def _assign_cells(
    items: DataFrame, tree: CellTree, quantizer: ProductQuantizer, shelf_rows: int
) -> DataFrame:
    """Add each item's cell (``_home``), partition (``_shelf``), ``_cosine`` to the centroid, ``_length`` and ``_code``."""
    get_broadcast_state = broadcast_object(
        items.sparkSession, (tree, tree.shelves(shelf_rows), quantizer)
    )
    schema = extend_schema(
        items, "_home int, _shelf int, _cosine double, _length double, _code binary"
    )
    names = schema.names

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, partition_ids, quantizer = get_broadcast_state()
        for batch in batches:
            vectors = to_numpy(batch["vector"])
            (directions, norms), cell_ids = unit_rows(vectors), tree.place(vectors)
            cosines = np.einsum("ij,ij->i", directions, tree.centres[cell_ids]).clip(
                -1, 1
            )
            codes = pack_rows(quantizer.encode(directions - tree.centres[cell_ids]))
            yield pa.record_batch(
                [
                    *batch.columns,
                    cell_ids,
                    partition_ids[cell_ids],
                    cosines,
                    norms,
                    codes,
                ],
                names,
            )

    return items.mapInArrow(assign_batches, schema)
