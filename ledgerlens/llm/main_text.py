"""The main text of web pages, from what the pages of one host have in common.

Pages are read into blocks where they lie, and the compressed blocks are dealt into groups. Suffix
arrays over the token streams count the distinct pages that share each long substring; the counts
are summed per host. What shared substrings cover is boilerplate; the unique runs are the article.

Most substrings are unique, and their hashes would outweigh the pages. The groups therefore first
compare marks, the leading part of each hash, and send whole hashes and counts only where a mark
recurs. Equal substrings have equal marks, so no repeat is missed.

Repetition alone errs in two ways, which the markup settles. An advert or a comment that occurs once
is unique, yet no article; and an article that is published twice is repeated, yet no boilerplate.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens.llm.batches import (
    sizes_to_offsets,
    segment_ids,
    apply_text_kernel,
    slice_by_size,
    utf8,
)
from ledgerlens.llm.hashing import hash_spans, find_runs
from ledgerlens.llm.html_blocks import Block, BlockParser
from ledgerlens.llm.rice import (
    RICE_CODE_TYPE,
    decode,
    decode_sorted,
    encode,
    encode_sorted,
)
from ledgerlens.llm.suffix_array import (
    SubstringCounts,
    count_pages,
    list_substrings,
    max_page_frequencies,
)
from ledgerlens.llm.url_filter import extract_host
from ledgerlens.operators.joins import join_lookup_table
from ledgerlens.scratch import stash

_COVERED_SHARE = 0.8
_MIN_COVERED_WORDS = 5
_WEIGHT_IF_REPEATED, _WEIGHT_AFTER_TITLE = 0.2, 3

# These bound the memory of a task and have no bearing on any text.
_PACKED_BYTES_PER_ARRAY = 2 * 1024 * 1024
_HTML_BYTES_PER_GROUP = 4 * 1024 * 1024
_GROUPS_PER_BUCKET = 2
# With more possible marks each takes more bits; with fewer, more unique substrings share one.
_MARKS_PER_HTML_BYTE = 4

_GROUP = ["host", "group"]
_GROUP_FIELDS = {"host": pa.string(), "group": pa.int64()}
_LONGS = pa.list_(pa.int64())
# A substring's ``place`` is its rank by hash within one ``part`` of a group.
_BUCKET_FIELDS = _GROUP_FIELDS | {"part": pa.int64(), "bucket": pa.int64()}
_MARKS = pa.schema(
    _BUCKET_FIELDS | {"first_place": pa.int64(), "marks": RICE_CODE_TYPE}
)
_SUSPECTS = pa.schema(_BUCKET_FIELDS | {"places": RICE_CODE_TYPE})
_REPEATS = _SUSPECTS.append(pa.field("pages", RICE_CODE_TYPE))
_COUNTS = _REPEATS.append(pa.field("hashes", RICE_CODE_TYPE))
# A row has either a body path and its votes, or a page and how widely each block of it is shared.
_FINDINGS = pa.schema(
    _GROUP_FIELDS
    | {"path": pa.string(), "votes": pa.int64()}
    | {"digest": pa.binary(), "shared": _LONGS, "host_pages": pa.int64()}
)

_PageBatches = Iterator[dict[bytes, list[Block]]]


@dataclass(frozen=True)
class TemplateConfig:
    """When repeated text is a site's template.

    Substrings count from ``min_tokens`` tokens. A block is template if ``page_share`` of the host's
    pages, and at least two, have it. Within an article element it takes ``article_page_share`` and
    at least four, and on a host of up to ``few_pages`` all of them.
    """

    min_tokens: int = 8
    page_share: float = 0.5
    article_page_share: float = 0.8
    few_pages: int = 6


class _BlockStats(NamedTuple):
    """A block, its number of words, and on how many pages most of those words are repeated."""

    block: Block
    words: int
    pages: int


class _TokenStream(NamedTuple):
    """The hashed tokens of pages end to end, and for each its page, its block and its kind."""

    tokens: np.ndarray
    page_of: np.ndarray
    block_of: np.ndarray
    is_word: np.ndarray


def extract_main_text(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    repetition: TemplateConfig = TemplateConfig(),
    group_pages: int = 256,
) -> DataFrame:
    """``key``, ``url``, the main ``text`` and its ``n_chars`` for every row, also a repeated one.

    The text is the article's blocks in page order, joined by one space. It is empty if the html is
    null or has no article. Pages without a host count as one host.

    Every page is judged against its whole host, in which equal pages count once. A large host is
    dealt by hash into groups of about ``group_pages`` pages, or fewer long ones, but that only
    divides the work.
    """
    rows = pages.select(key, url, html, extract_host(url)).toDF(
        "key", "url", "html", "host"
    )
    # Every pass takes all columns of the groups, so that they share one parse and one shuffle.
    groups = _partition_pages(rows, group_pages).groupBy(*_GROUP)

    def per_group(
        work: Callable[..., pa.Table], given: DataFrame, schema: StructType
    ) -> DataFrame:
        def apply(group: pa.Table, figures: pa.Table) -> pa.Table:
            return work(
                group,
                _iter_page_batches(group, _PACKED_BYTES_PER_ARRAY),
                figures,
                repetition,
            )

        return groups.cogroup(given.groupBy(*_GROUP)).applyInArrow(apply, schema)

    def mark(group: pa.Table) -> pa.Table:
        return _emit_substring_signatures(
            group, _iter_page_batches(group, _PACKED_BYTES_PER_ARRAY), repetition
        )

    census = _compute_host_stats(
        groups.applyInArrow(
            _list_page_digests, "host string, group long, digest binary"
        )
    )

    def per_bucket(
        work: Callable[..., pa.Table], sent: DataFrame, schema: pa.Schema
    ) -> DataFrame:
        answers = sent.groupBy("host", "bucket").applyInArrow(
            work, from_arrow_schema(schema)
        )
        return answers.unionByName(census, allowMissingColumns=True)

    marks = groups.applyInArrow(mark, from_arrow_schema(_MARKS))
    suspects = per_bucket(_find_duplicate_signatures, marks, _SUSPECTS)
    counts = per_group(
        _count_candidate_substrings, suspects, from_arrow_schema(_COUNTS)
    )
    repeats = per_bucket(_sum_bucket_counts, counts, _REPEATS)
    findings = per_group(_find_repeats, repeats, from_arrow_schema(_FINDINGS))
    votes = F.sum("votes").over(Window.partitionBy("host", "path", "digest"))
    schema = (
        rows.select("key", "url")
        .schema.toNullable()
        .add("rows", "long")
        .add("text", "string")
    )
    texts = per_group(_extract_group_texts, findings.withColumn("votes", votes), schema)
    found = texts.withColumn("rows", explode(sequence(lit(1), "rows"))).drop("rows")
    return found.select("*", length("text").cast("long")).toDF(
        key, url, "text", "n_chars"
    )


def _partition_pages(rows: DataFrame, group_pages: int) -> DataFrame:
    """The packed pages by group. No hash can part equal rows, so they become one and a count."""
    size = F.sum(octet_length("html"))
    needed = ceil(greatest(F.count("*") / group_pages, size / _HTML_BYTES_PER_GROUP))
    sizes = rows.groupBy("host").agg(needed.alias("groups"), size.alias("host_bytes"))
    packed = rows.withColumn(
        "blocks", apply_text_kernel(_pack_blocks, "binary", "html")
    ).drop("html")
    one_group = {"groups": 1, "host_bytes": _HTML_BYTES_PER_GROUP}
    sized = join_lookup_table(
        packed, stash(sizes.where("groups > 1")), ["host"]
    ).na.fill(one_group)
    dealt = sized.withColumn("group", pmod(xxhash64("key", "url", "blocks"), "groups"))
    return (
        dealt.repartition(*_GROUP)
        .groupBy(*dealt.columns)
        .agg(F.count("*").alias("rows"))
    )


def _pack_blocks(pages: pa.Array) -> pa.Array:
    reader = BlockParser()
    writer = json.JSONEncoder(ensure_ascii=False, separators=(",", ":"))
    written = (writer.encode(reader.read(page)) for page in pages.to_pylist())
    return pa.array([_compress(blocks.encode()) for blocks in written], pa.binary())


def _compress(plain: bytes) -> bytes:
    return len(plain).to_bytes(4) + pa.Codec("zstd", 5).compress(plain, asbytes=True)


def _decompress(packed: bytes) -> bytes:
    return pa.decompress(packed[4:], int.from_bytes(packed[:4]), "zstd", asbytes=True)


def _digest(packed: bytes) -> bytes:
    return hashlib.sha256(packed).digest()[:16]


def _get_group_key(group: pa.Table) -> dict:
    return {name: group[name][0].as_py() for name in _GROUP}


def _iter_page_batches(group: pa.Table, limit: int) -> _PageBatches:
    """The group's distinct pages by digest, about ``limit`` packed bytes of them at a time.

    The parts are the same in every pass, in whatever order the rows arrive.
    """
    distinct = sorted(set(group["blocks"].to_pylist()))
    for part in slice_by_size(np.array(list(map(len, distinct))), limit):
        yield {
            _digest(page): list(map(Block._make, json.loads(_decompress(page))))
            for page in distinct[part]
        }


def _list_page_digests(group: pa.Table) -> pa.Table:
    name = _get_group_key(group)
    digests = set(map(_digest, group["blocks"].to_pylist()))
    return pa.Table.from_pylist(
        [name | {"digest": digest} for digest in sorted(digests)]
    )


def _compute_host_stats(listed: DataFrame) -> DataFrame:
    """Per group, its host's number of distinct pages and the ``copies`` that another one counts."""
    is_first = col("group") == F.min("group").over(Window.partitionBy("host", "digest"))
    copies = collect_list(when(~col("is_first"), col("digest"))).alias("copies")
    own = count_if("is_first").alias("host_pages")
    groups = listed.withColumn("is_first", is_first).groupBy(*_GROUP).agg(copies, own)
    return groups.withColumn(
        "host_pages", F.sum("host_pages").over(Window.partitionBy("host"))
    )


def _hash_range_index(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """In which of so many equal ranges each hash lies."""
    return ((hashes >> 2) + 2**61) // -(-(2**62) // max(1, ranges))


def _bucket_hashes(
    group: pa.Table, part: int, hashes: np.ndarray
) -> tuple[dict, np.ndarray]:
    """The leading columns of a row for each bucket of ascending ``hashes``, and their bounds."""
    buckets = group["groups"][0].as_py() // _GROUPS_PER_BUCKET
    used, sizes = np.unique(_hash_range_index(hashes, buckets), return_counts=True)
    name = _get_group_key(group) | {"part": part}
    columns = {column: [value] * len(used) for column, value in name.items()}
    return columns | {"bucket": used}, sizes_to_offsets(sizes)


def _build_response_keys(
    sent: pa.Table, bounds: np.ndarray, kept: np.ndarray
) -> tuple[list, np.ndarray]:
    """The leading columns of the rows that hold any ``kept`` item, and those items' bounds."""
    bounds = np.searchsorted(kept, bounds)
    return sent.select(list(_BUCKET_FIELDS)).filter(
        np.diff(bounds) > 0
    ).columns, np.unique(bounds)


def _get_part_responses(part: int, figures: pa.Table) -> pa.Table:
    return figures.filter(figures["part"].fill_null(-1).to_numpy() == part).sort_by(
        "bucket"
    )


def _get_host_stats(figures: pa.Table) -> tuple[set[bytes], int]:
    [census] = figures.select(["copies", "host_pages"]).drop_null().to_pylist()
    return set(census["copies"]), census["host_pages"]


def _emit_substring_signatures(
    group: pa.Table, parts: _PageBatches, rule: TemplateConfig
) -> pa.Table:
    """The mark of each of the group's substrings, in buckets by hash."""
    possible = group["host_bytes"][0].as_py() * _MARKS_PER_HTML_BYTE
    tables = []
    for part, pages in enumerate(parts):
        stream = _build_token_stream(list(pages.values()), rule.min_tokens)
        hashes, _ = list_substrings(stream.tokens, stream.page_of, rule.min_tokens)
        columns, bounds = _bucket_hashes(group, part, hashes)
        marks = encode_sorted(_hash_range_index(hashes, possible), bounds)
        tables.append(
            pa.table(columns | {"first_place": bounds[:-1], "marks": marks}, _MARKS)
        )
    return pa.concat_tables(tables)


def _find_duplicate_signatures(sent: pa.Table) -> pa.Table:
    """The places of the substrings whose mark occurs more than once."""
    marks, bounds = decode_sorted(sent["marks"])
    rising = np.sort(marks)
    # A bucket spans the possible marks of a few groups, which bounds the table.
    kept = np.flatnonzero(
        np.isin(marks, rising[1:][np.diff(rising) == 0], kind="table")
    )
    places = (
        kept + (sent["first_place"].to_numpy() - bounds[:-1])[segment_ids(bounds)[kept]]
    )
    columns, bounds = _build_response_keys(sent, bounds, kept)
    return pa.table([*columns, encode_sorted(places, bounds)], schema=_SUSPECTS)


def _count_candidate_substrings(
    group: pa.Table, parts: _PageBatches, figures: pa.Table, rule: TemplateConfig
) -> pa.Table:
    """The group's substrings that may be repeated and their page counts, in buckets by hash."""
    (copies, _), tables = _get_host_stats(figures), []
    for part, pages in enumerate(parts):
        tokens, page_of, *_ = _build_token_stream(list(pages.values()), rule.min_tokens)
        hashes, is_suspect = list_substrings(tokens, page_of, rule.min_tokens)
        is_suspect[decode_sorted(_get_part_responses(part, figures)["places"])[0]] = (
            True
        )
        places = np.flatnonzero(is_suspect)
        # A copy adds nothing to the sums, but lists its substrings in order to learn them.
        counted = np.array([digest not in copies for digest in pages])[page_of]
        counts = count_pages(
            tokens[counted], page_of[counted], rule.min_tokens, hashes[places]
        )
        columns, bounds = _bucket_hashes(group, part, hashes[places])
        columns["places"] = encode_sorted(places, bounds)
        columns["pages"] = encode(counts, bounds)
        columns["hashes"] = encode_sorted(hashes[places], bounds)
        tables.append(pa.table(columns, _COUNTS))
    return pa.concat_tables(tables)


def _sum_bucket_counts(counts: pa.Table) -> pa.Table:
    """The places of the substrings that the host repeats, and their host-wide counts."""
    hashes, bounds = decode_sorted(counts["hashes"])
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, decode(counts["pages"])[0]).astype(np.int64)[codes]
    kept = np.flatnonzero(totals > 1)
    columns, bounds = _build_response_keys(counts, bounds, kept)
    places = encode_sorted(decode_sorted(counts["places"])[0][kept], bounds)
    return pa.table([*columns, places, encode(totals[kept], bounds)], schema=_REPEATS)


def _find_repeats(
    group: pa.Table, parts: _PageBatches, figures: pa.Table, rule: TemplateConfig
) -> pa.Table:
    """How widely the host shares each block, and the group's votes for every path it may need."""
    copies, host_pages = _get_host_stats(figures)
    found = []
    votes = Counter()
    name = _get_group_key(group)
    for part, pages in enumerate(parts):
        sharing = _block_page_frequencies(
            list(pages.values()), _get_part_responses(part, figures), rule.min_tokens
        )
        for (digest, blocks), shared in zip(pages.items(), sharing):
            found.append(
                name | {"digest": digest, "shared": shared, "host_pages": host_pages}
            )
            if weights := _score_body_candidates(
                _remove_boilerplate(
                    _build_block_stats(blocks, shared), host_pages, rule
                )
            ):
                votes.update({path: 0 for path, _ in weights})
                votes[_select_body_path(weights, Counter())] += digest not in copies
    found += [name | {"path": path, "votes": count} for path, count in votes.items()]
    return pa.Table.from_pylist(found, _FINDINGS)


def _extract_group_texts(
    group: pa.Table, parts: _PageBatches, findings: pa.Table, rule: TemplateConfig
) -> pa.Table:
    """The text of each of the group's pages."""
    rows = findings.drop_columns(_GROUP).to_pylist()
    texts = {}
    votes = Counter({row["path"]: row["votes"] for row in rows if not row["digest"]})
    figures = {
        row["digest"]: (row["shared"], row["host_pages"])
        for row in rows
        if row["digest"]
    }
    for pages in parts:
        for digest, blocks in pages.items():
            shared, host_pages = figures[digest]
            page = _remove_boilerplate(
                _build_block_stats(blocks, shared), host_pages, rule
            )
            article = _select_content_blocks(page, votes) if page else []
            texts[digest] = " ".join(seen.block.text for seen in article)
    text = pa.array(
        [texts[_digest(page)] for page in group["blocks"].to_pylist()], pa.string()
    )
    return group.select(["key", "url", "rows"]).append_column("text", text)


def _build_token_stream(pages: list[list[Block]], min_tokens: int) -> _TokenStream:
    blocks = [block for page in pages for block in page]
    text, text_bounds = utf8(pa.array([block.text for block in blocks], pa.string()))
    starts, ends = find_runs(text != ord(" "), text_bounds)
    words = np.diff(np.searchsorted(starts, text_bounds))
    paths, path_bounds = utf8(
        pa.array([f"< {block.path}" for block in blocks], pa.string())
    )

    # A block's words follow a token for its place, repeated until even a short block can match.
    bounds = sizes_to_offsets(np.maximum(words + 1, min_tokens))
    block_of = segment_ids(bounds)
    is_word = np.arange(bounds[-1]) >= (bounds[1:] - words)[block_of]
    tokens = hash_spans(paths, path_bounds[:-1], path_bounds[1:])[block_of]
    tokens[is_word] = hash_spans(text, starts, ends)
    # A teaser that other pages show beside their articles is no repeat of an article's own words.
    tokens ^= np.array([block.article > 0 for block in blocks], np.uint64)[block_of]
    page_of = segment_ids(sizes_to_offsets(np.array(list(map(len, pages)))))[block_of]
    return _TokenStream(tokens, page_of, block_of, is_word)


def _block_page_frequencies(
    pages: list[list[Block]], repeats: pa.Table, min_tokens: int
) -> list[list[int]]:
    """For each block of each page, on how many pages most of its words are repeated."""
    tokens, page_of, block_of, is_word = _build_token_stream(pages, min_tokens)
    hashes, _ = list_substrings(tokens, page_of, min_tokens)
    known = SubstringCounts(
        hashes[decode_sorted(repeats["places"])[0]], decode(repeats["pages"])[0]
    )
    sharing = max_page_frequencies(tokens, page_of, min_tokens, known)
    words = np.bincount(block_of[is_word])
    rising = np.sort(block_of[is_word] << 32 | sharing[is_word]) & 0xFFFFFFFF
    shared = rising[
        sizes_to_offsets(words)[1:] - np.ceil(words * _COVERED_SHARE).astype(int)
    ].tolist()
    return [
        shared[start:end]
        for start, end in pairwise(sizes_to_offsets(list(map(len, pages))))
    ]


def _build_block_stats(blocks: list[Block], shared: list[int]) -> list[_BlockStats]:
    return [
        _BlockStats(block, block.text.count(" ") + 1, pages)
        for block, pages in zip(blocks, shared)
    ]


def _remove_boilerplate(
    page: list[_BlockStats], host_pages: int, rule: TemplateConfig
) -> list[_BlockStats]:
    """The blocks that neither repetition across the host nor the markup rules out.

    If only one heading is left, that is the title.
    """
    outside = max(2, rule.page_share * host_pages)
    inside = max(
        4, min(host_pages, rule.few_pages), rule.article_page_share * host_pages
    )
    page = [seen for seen in page if not seen.block.furniture]
    template = [
        seen.pages >= (inside if seen.block.article else outside) for seen in page
    ]
    spared = _find_republished_element(page, template)
    left = [
        seen
        for seen, drop in zip(page, template)
        if not drop or _get_container_id(seen) == spared
    ]
    titled = {seen.block.article for seen in left if seen.block.is_title} - {0}
    if titled:
        return [seen for seen in left if seen.block.article in titled]
    left = [seen for seen in left if seen.block.in_main] or left
    headings = [
        at
        for at, seen in enumerate(left)
        if seen.block.is_title or seen.block.is_subtitle
    ]
    if len(headings) == 1:
        [at] = headings
        left[at] = left[at]._replace(block=left[at].block._replace(is_title=True))
    return left


def _get_container_id(seen: _BlockStats) -> int:
    return seen.block.article or seen.block.containers[-1]


def _find_republished_element(
    page: list[_BlockStats], template: list[bool]
) -> int | None:
    """The marked or titled element, if any, that only seems template because its pages are copies.

    Without it the page would have no title and next to no text.
    """
    repeated, unique, eligible = Counter(), 0, set()
    for seen, is_template in zip(page, template):
        if is_template:
            repeated[_get_container_id(seen)] += seen.words
            if seen.block.article or seen.block.is_title:
                eligible.add(_get_container_id(seen))
        elif seen.block.is_title:
            return None
        elif not seen.block.is_link:
            unique += seen.words
    best = max(eligible - {0}, key=repeated.get, default=None)
    return (
        best if repeated[best] >= _COVERED_SHARE * (repeated[best] + unique) else None
    )


def _score_body_candidates(page: list[_BlockStats]) -> Counter:
    """How much each element, by path and number, looks like the body: unique text after a title."""
    after_title = {
        following.block.containers[-1]
        for seen, following in pairwise(page)
        if seen.block.is_title
    }
    weights = Counter()
    for block, words, pages in page:
        element = block.containers[-1]
        if element in after_title and not block.is_link:
            words *= _WEIGHT_AFTER_TITLE
        elif block.is_link or pages > 1 and not block.article:
            words *= _WEIGHT_IF_REPEATED
        weights[block.path, element] += words
    return weights


def _select_body_path(weights: Counter, votes: Counter) -> str:
    """Where the article's body is: where it is on most pages, else where it seems to be here."""
    by_path = Counter()
    for (path, _), weight in weights.items():
        by_path[path] += weight
    return max(by_path, key=lambda path: (votes[path], by_path[path]))


def _select_content_blocks(
    page: list[_BlockStats], votes: Counter
) -> list[_BlockStats]:
    """The blocks of the article, less the elements in it that are wholly repeated."""
    weights = _score_body_candidates(page)
    path = _select_body_path(weights, votes)
    core = max(
        (seen.block for seen in page),
        key=lambda block: weights[path, block.containers[-1]],
    )
    run = _expand_to_article(core, page)
    words, repeated = Counter(), Counter()
    for block, count, pages in run:
        words[block.containers[-1]] += count
        repeated[block.containers[-1]] += count if pages > 1 else 0
    if 2 * repeated[core.containers[-1]] > words[core.containers[-1]]:
        # The article itself stands on another page too, so repetition says nothing about its parts.
        return run
    needed = {
        part: max(_MIN_COVERED_WORDS, _COVERED_SHARE * words[part]) for part in words
    }
    covered = {part for part in words if repeated[part] >= needed[part]}
    return [
        seen
        for seen in run
        if seen.block.is_title or seen.block.containers[-1] not in covered
    ]


def _expand_to_article(core: Block, page: list[_BlockStats]) -> list[_BlockStats]:
    """The marked articles that are placed like ``core``, or else its title and its like."""
    body = [at for at, seen in enumerate(page) if seen.block.path.startswith(core.path)]
    if core.article:
        articles = {page[at].block.article for at in body} - {0}
        return [seen for seen in page if seen.block.article in articles]
    start = next(at for at in body if page[at].block is core)
    titles = [at for at in range(start + 1) if page[at].block.is_title][-1:]
    for title in titles:
        around = max(set(core.containers).intersection(page[title].block.containers))
        body = [
            at for at in body if at >= title and around in page[at].block.containers
        ]
    run = (page[at] for at in sorted({*titles, *range(body[0], body[-1] + 1)}))
    return [seen for seen in run if seen.block.is_title or not seen.block.is_link]
