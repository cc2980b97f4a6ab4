"""Token counts that follow edits without encoding a text again.

A document keeps a segment tree over leaves of about LEAF_CHARS characters. The
leaves end where no token can span the cut, so their counts add up. An edit
encodes the leaves it touches, with a neighbour where it reaches a cut, and
corrects the sums above them.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dwh.llm.tokens import encoder, vocabulary

LEAF_CHARS = 1000
TREE = "struct<ends: array<int>, sums: array<int>>"
EDITS = "array<struct<start: int, stop: int, text: string>>"

# The single space between two words: a token starts there whatever surrounds it.
_CUT = re.compile(r"(?<=\S) (?=\S)")


def leaf_ends(text: str, leaf: int = LEAF_CHARS) -> list[int]:
    """Where the leaves of a text end; a run without a place to cut is one leaf."""
    ends, at = [], leaf
    while at < len(text) and (cut := _CUT.search(text, at)):
        ends.append(cut.start())
        at = cut.start() + leaf
    return [*ends, len(text)]


def build_sums(counts: list[int]) -> list[int]:
    """A segment tree: node i sums nodes 2i and 2i + 1; the leaves come last."""
    size = 1 << (len(counts) - 1).bit_length()
    sums = [0] * size + counts + [0] * (size - len(counts))
    for node in range(size - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def set_count(sums: list[int], leaf: int, count: int) -> None:
    """Change one leaf and the sums above it."""
    node = len(sums) // 2 + leaf
    change = count - sums[node]
    while change and node:
        sums[node] += change
        node //= 2


def apply_edits(text: str, ends: list[int], sums: list[int], edits: list[dict], count) -> tuple[str, list[int], int]:
    """The edited text, its leaves' ends and the number of characters encoded.

    `sums` is corrected in place. Edits replace [start, stop) of the old text and
    must not overlap. A leaf that is merged into its neighbour becomes empty.
    """
    edits = sorted(edits, key=lambda e: (e["start"], e["stop"]))
    regions: list[list] = []  # first leaf, last leaf, its edits
    leaf = 0
    for edit in edits:
        while leaf < len(ends) - 1 and ends[leaf] < edit["start"]:
            leaf += 1
        first = last = leaf
        # A cut stays one only with a letter before it and " x" after it untouched.
        while first and edit["start"] < (ends[first - 1] + 2):
            first -= 1
        while last < len(ends) - 1 and edit["stop"] >= ends[last]:
            last += 1
        if regions and first <= regions[-1][1]:
            regions[-1][0] = min(regions[-1][0], first)
            regions[-1][1] = max(last, regions[-1][1])
            regions[-1][2].append(edit)
        else:
            regions.append([first, last, [edit]])
    parts, new_ends, at, encoded = [], list(ends), 0, 0
    shift = done = 0
    for first, last, changes in regions:
        begin = ends[first - 1] if first else 0
        for i in range(done, first):
            new_ends[i] = ends[i] + shift
        parts.append(text[at:begin])
        fresh, at = [], begin
        for edit in changes:
            fresh += [text[at : edit["start"]], edit["text"] or ""]
            at = max(at, edit["stop"])
        fresh.append(text[at : ends[last]])
        region = "".join(fresh)
        set_count(sums, first, count(region))
        encoded += len(region)
        shift += len(region) - (ends[last] - begin)
        for i in range(first, last + 1):
            new_ends[i] = ends[last] + shift
            if i > first:
                set_count(sums, i, 0)
        parts.append(region)
        at, done = ends[last], last + 1
    for i in range(done, len(ends)):
        new_ends[i] = ends[i] + shift
    parts.append(text[at:])
    return "".join(parts), new_ends, encoded


def with_token_trees(docs: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """doc_id, text and its token tree; sums[1] is the document's token count."""
    ranks = ranks or vocabulary()

    def build(batches):
        encode = encoder(ranks).encode
        for batch in batches:
            trees = []
            for text in batch.column(1):
                text = text.as_py() or ""
                ends = leaf_ends(text)
                starts = [0, *ends[:-1]]
                trees.append({"ends": ends, "sums": build_sums([len(encode(text[a:b])) // 4 for a, b in zip(starts, ends)])})
            kind = pa.struct([("ends", pa.list_(pa.int32())), ("sums", pa.list_(pa.int32()))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(trees, kind)], ["doc_id", "text", "tree"])

    return docs.select("doc_id", "text").mapInArrow(build, f"doc_id bigint, text string, tree {TREE}")


def recount(trees: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """Apply the column `edits` of a table with token trees.

    Returns doc_id, the edited text and its tree, tokens_before, n_edits, and
    encoded_chars, the characters that had to be encoded. NULL or no edits leave a row as it is.
    """
    ranks = ranks or vocabulary()

    def update(batches):
        encode = encoder(ranks).encode
        names = ["doc_id", "text", "tree", "tokens_before", "n_edits", "encoded_chars"]
        for batch in batches:
            texts, trees, before, numbers, encoded = [], [], [], [], []
            for text, tree, edits in zip(*(batch.column(i) for i in (1, 2, 3))):
                text, tree, edits = text.as_py() or "", tree.as_py(), edits.as_py() or []
                chars = 0
                before.append(tree["sums"][1])
                if edits:
                    text, ends, chars = apply_edits(text, tree["ends"], tree["sums"], edits, lambda t: len(encode(t)) // 4)
                    tree = {"ends": ends, "sums": tree["sums"]}
                texts.append(text), trees.append(tree), numbers.append(len(edits)), encoded.append(chars)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(texts, pa.string()), pa.array(trees, batch.column(2).type),
                pa.array(before, pa.int64()), pa.array(numbers, pa.int32()), pa.array(encoded, pa.int64()),
            ], names)

    return trees.select("doc_id", "text", "tree", "edits").mapInArrow(
        update, f"doc_id bigint, text string, tree {TREE}, tokens_before bigint, n_edits int, encoded_chars bigint"
    )


_PERSONAL = re.compile(
    r"@[\w-]+(?:\.[\w-]+)+"  # the domain of an e-mail address
    r"|\+\d[\d ()-]{7,}\d"  # an international telephone number
    r"|\d{1,3}(?:\.\d{1,3}){3}(?![\d.])"  # an IPv4 address
)
_LOCAL_PART = re.compile(r"[\w.+-]*\Z")


def personal_data_edits(text: str) -> list[dict]:
    """Edits that mask e-mail addresses, telephone numbers and IP addresses."""
    edits, last = [], 0
    for found in _PERSONAL.finditer(text):
        start, mask = found.start(), "<number>"
        if found[0][0] == "@":
            # At most 64 characters may stand before the @ of an address.
            start, mask = _LOCAL_PART.search(text, max(last, start - 64), start).start(), "<e-mail>"
        edits.append({"start": start, "stop": found.end(), "text": mask})
        last = found.end()
    return edits


def counts_after_masking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document before and after personal data is masked."""
    trees = with_token_trees(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def mask(batches):
        for batch in batches:
            edits = [personal_data_edits(text.as_py() or "") for text in batch.column(1)]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, kind)], [*batch.schema.names, "edits"])

    edited = trees.mapInArrow(mask, f"doc_id bigint, text string, tree {TREE}, edits {EDITS}")
    return recount(edited).select(
        "doc_id", "tokens_before", F.col("tree.sums")[1].cast("bigint").alias("n_tokens"), "n_edits", "encoded_chars",
        F.length("text").alias("n_chars"),
    )
