"""Detect license notices in documents using only built-in Spark functions.

A template matches when a window of the text contains most of its shingles. Templates are grouped by
`reach`, their shingle count rounded up to a power of two. For each group, the text is scanned with
sliding windows of `2 * reach` shingles and 50% overlap, so every template-length passage fits
entirely within a window. MinHash LSH retrieves candidate templates for each window, and an exact
containment check verifies them.

Each window keeps only the shingles that occur in its group's templates, since no others count
towards containment. This raises its Jaccard similarity to any template it contains, and leaves
nothing to MinHash in ordinary prose. Only the matches are shuffled.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_intersect,
    array_max,
    array_min,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    floor,
    from_json,
    get,
    inline,
    lit,
    log2,
    lower,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rotorwatch.llm.arrays import bind
from rotorwatch.llm.batches import sanitize_text
from rotorwatch.llm.license_templates import LICENSES, LICENSE_CATEGORIES, License

# Limit the size of the template shingles and LSH bands, which are broadcast to every executor.
MAX_CATALOGUE_CHARS = 1 << 20
MAX_TEMPLATES = 10_000


@dataclass(frozen=True)
class TemplateGroup:
    """Templates with the same `reach`, their `shingles`, and the minimum overlap for a match."""

    reach: int
    shingles: frozenset[int]
    least_shared: int
    least_similarity: float
    bands: int


@dataclass(frozen=True)
class LicenseScanner:
    """Find passages that contain at least `min_containment` of a template's distinct shingles.

    The number of LSH bands, each of `band_rows` hashes, is chosen so that even the least similar
    matching window is retrieved with probability `recall`. Words are case-insensitive runs of
    letters and digits.
    """

    licenses: Sequence[License] = LICENSES
    shingle_words: int = 3
    min_containment: float = 0.8
    band_rows: int = 2
    recall: float = 0.9999

    def __post_init__(self) -> None:
        lengths = [len(template) for lic in self.licenses for template in lic.wordings]
        if not 0 < len(lengths) <= MAX_TEMPLATES or sum(lengths) > MAX_CATALOGUE_CHARS:
            raise ValueError(
                f"expected 1 to {MAX_TEMPLATES} wordings of {MAX_CATALOGUE_CHARS} characters in all"
            )
        if not (0 < self.min_containment <= 1 and 0 < self.recall < 1):
            raise ValueError("containment and recall lie between 0 and 1")

    def matches(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each match's `key`, `license`, `terms`, `wording`, `containment` and word span.

        The `n_shared` shingles span the zero-based range [`start_word`, `end_word`). A passage may
        be reported again for a window that contains only most of it. Null text has no matches.
        Rows with the same key, including null, are treated as one document.
        """
        templates = self._wordings(docs.sparkSession)
        groups = self.scales(docs.sparkSession)
        tokenized = docs.select(
            col(key).alias("key"), _split_words(sanitize_text(text)).alias("words")
        )
        windows = self._windows(tokenized, groups)
        lsh_index = self._with_bands(templates, col("shingles"), groups).select(
            "band", "number"
        )
        window_bands = self._with_bands(windows, col("marks.shingle"), groups)
        candidates = window_bands.join(broadcast(lsh_index), "band").drop(
            "band", "reach"
        )
        shared_hits = F.filter(
            "marks", lambda hit: array_contains("shingles", hit["shingle"])
        )
        n_shared = size(array_intersect("marks.shingle", "shingles"))
        return (
            candidates.join(broadcast(templates), "number")
            .filter(n_shared >= col("needed"))
            .select(
                col("key").alias(key),
                "license",
                "terms",
                "wording",
                (n_shared / size("shingles")).alias("containment"),
                n_shared.alias("n_shared"),
                array_min(shared_hits["at"]).alias("start_word"),
                (array_max(shared_hits["at"]) + self.shingle_words).alias("end_word"),
            )
            .distinct()
        )

    def scan(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return one row per key with sorted `licenses`, their strictest `terms`, and `notices`.

        Related licenses share most of their text, so only the best of overlapping matches is kept,
        ranked by containment and then shared shingle count. Ties go to the license name that sorts
        last. `notices` holds the first remaining match for each license. Documents with no matches
        get empty arrays and null `terms`.
        """
        keyed_docs = docs.select(col(key).alias("key"), col(text).alias("text"))
        notice = struct("start_word", "end_word", "license", "terms", "containment")
        rank_key = struct(
            "containment", "n_shared", "license", "start_word", "end_word"
        )
        first_notices = (
            _with_passage_ids(self.matches(keyed_docs, "key"))
            .groupBy("key", "passage")
            .agg(max_by(notice, rank_key).alias("notice"))
            .groupBy("key", "notice.license")
            .agg(F.min("notice").alias("notice"))
        )
        notices = (
            first_notices.unionByName(
                keyed_docs.select("key"), allowMissingColumns=True
            )
            .groupBy("key")
            .agg(sort_array(collect_list("notice")).alias("notices"))
        )
        matched_categories = array_intersect(
            lit(list(reversed(LICENSE_CATEGORIES))), "notices.terms"
        )
        return notices.select(
            col("key").alias(key),
            sort_array("notices.license").alias("licenses"),
            get(matched_categories, 0).alias("terms"),
            "notices",
        )

    def scales(self, spark: SparkSession) -> list[TemplateGroup]:
        """Group templates by `reach` and compute the LSH band count each needs to meet `recall`."""
        by_reach = defaultdict(list)
        for row in (
            self._wordings(spark).select("reach", "needed", "shingles").collect()
        ):
            by_reach[row.reach].append(row)
        groups = []
        for reach, rows in sorted(by_reach.items()):
            shingles = frozenset(shingle for row in rows for shingle in row.shingles)
            # Worst case: a full window shares only the minimum required shingles with the template.
            max_window_size = min(2 * reach, len(shingles))
            min_similarity = min(
                r.needed / (max_window_size + len(r.shingles) - r.needed) for r in rows
            )
            band_miss_prob = 1 - min_similarity**self.band_rows
            n_bands = (
                math.ceil(math.log(1 - self.recall, band_miss_prob))
                if band_miss_prob
                else 1
            )
            groups.append(
                TemplateGroup(
                    reach,
                    shingles,
                    min(r.needed for r in rows),
                    min_similarity,
                    n_bands,
                )
            )
        return groups

    def _wordings(self, spark: SparkSession) -> DataFrame:
        records = [
            {
                "license": lic.name,
                "terms": lic.terms,
                "wording": template_index,
                "text": text,
            }
            for lic in self.licenses
            for template_index, text in enumerate(lic.wordings)
        ]
        schema = (
            "array<struct<license: string, terms: string, wording: int, text: string>>"
        )
        catalogue = posexplode(from_json(lit(json.dumps(records)), schema))
        templates = spark.range(1, numPartitions=1).select(
            catalogue.alias("number", "row")
        )
        shingles = expr(f"""if(size(words) < {self.shingle_words},
                raise_error('shorter than a shingle: ' || row.text),
                array_distinct(transform(
                    sequence(0, size(words) - {self.shingle_words}), at -> {self._shingle_at()}
                )))""")
        n_shingles = size("shingles")
        templates = templates.withColumn("words", _split_words(col("row.text")))
        return templates.withColumn("shingles", shingles).select(
            "number",
            "row.license",
            "row.terms",
            "row.wording",
            "shingles",
            F.pow(lit(2), ceil(F.round(log2(n_shingles), 9)))
            .cast("int")
            .alias("reach"),
            ceil(F.round(n_shingles * self.min_containment, 9)).alias("needed"),
        )

    def _shingle_at(self) -> str:
        """Build a SQL expression that hashes the shingle starting at index `at` of `words`."""
        word_exprs = (
            f"get(words, at + {offset})" for offset in range(self.shingle_words)
        )
        return f"xxhash64({', '.join(word_exprs)})"

    def _windows(
        self, tokenized: DataFrame, groups: Sequence[TemplateGroup]
    ) -> DataFrame:
        """Return each group's windows that have enough template shingle hits (`marks`) to match."""
        shingle_sql = self._shingle_at()
        known_hashes_sql = _sql_in_list(
            frozenset().union(*(group.shingles for group in groups))
        )
        doc_hits = tokenized.selectExpr(
            "key",
            f"""transform(filter(sequence(0, size(words)), at -> {shingle_sql} IN {known_hashes_sql}),
                at -> named_struct('at', at, 'shingle', {shingle_sql})) AS known""",
        )

        def find_group_windows(group: TemplateGroup) -> Column:
            group_hits = expr(
                f"filter(known, mark -> mark.shingle IN {_sql_in_list(group.shingles)})"
            )
            return bind(group_hits, lambda hits: _find_candidate_windows(hits, group))

        return doc_hits.select("key", inline(concat(*map(find_group_windows, groups))))

    def _with_bands(
        self, df: DataFrame, shingles: Column, groups: Sequence[TemplateGroup]
    ) -> DataFrame:
        """Explode each row into one row per LSH `band` key of its shingles."""
        n_bands = coalesce(
            *[when(col("reach") == group.reach, group.bands) for group in groups]
        )

        def min_hash(band: Column, row: int) -> Column:
            return array_min(transform(shingles, lambda s: xxhash64(band, lit(row), s)))

        def band_key(band: Column) -> Column:
            return xxhash64(
                "reach", *[min_hash(band, row) for row in range(self.band_rows)]
            )

        band_keys = transform(sequence(lit(1), n_bands), band_key)
        return df.withColumn("band", explode(band_keys))


def _split_words(text: Column) -> Column:
    return array_remove(split(lower(text), r"[^\p{L}\p{N}]+"), "")


def _sql_in_list(hashes: frozenset[int]) -> str:
    return f"({', '.join(f'{value}L' for value in sorted(hashes))})"


def _find_candidate_windows(hits: Column, group: TemplateGroup) -> Column:
    """Return the windows with enough shingle hits to match, in time linear in the number of hits.

    `hits` must be sorted by position. Windows with no hit in their first half are skipped, since
    the next window contains all of their hits.
    """

    def stride_index(hit: Column) -> Column:
        return floor(hit["at"] / group.reach)

    def build_window(first_hit: Column, i: Column) -> Column:
        starts_window = (i == 0) | (
            stride_index(get(hits, i - 1)) < stride_index(first_hit)
        )
        has_enough_hits = (
            stride_index(get(hits, i + group.least_shared - 1))
            <= stride_index(first_hit) + 1
        )
        lookahead = transform(
            sequence(i, i + 2 * group.reach - 1), lambda j: get(hits, j)
        )
        window_hits = F.filter(
            lookahead, lambda hit: stride_index(hit) <= stride_index(first_hit) + 1
        )
        window = struct(lit(group.reach).alias("reach"), window_hits.alias("marks"))
        return when(starts_window & has_enough_hits, window)

    return array_compact(transform(hits, build_window))


def _with_passage_ids(matches: DataFrame) -> DataFrame:
    """Assign a `passage` id to each run of overlapping matches within a document."""
    window_spec = Window.partitionBy("key").orderBy("start_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn(
        "opens", coalesce(col("start_word") >= prev_max_end, lit(True))
    )
    return flagged.withColumn("passage", count_if("opens").over(window_spec))
