"""Main text of web pages, by wrappers inferred for each host.

A wrapper is a union-free regular expression over the text slots of a host's
pages; a slot is the text that stands directly in one open container.  It
starts as one page's stream of slots; every further stream is aligned with it,
and mismatches become optional or repeated groups.  Each page is then matched
with its host's wrapper, so that text is judged by its place in the template:
article text, or menus, notices and the like.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.llm.html_tokens import BLOCKS, blocks
from lifelens.llm.storage import written
from lifelens.llm.url_filter import host_of
from lifelens.sources.tables import read_table

SIDE_TAGS = frozenset("head nav footer aside form fieldset menu dialog".split())
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navigation navbar menu "
    "breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent notice notices notification alert gdpr comment "
    "comments disqus reply replies respond discussion share sharing social related recommended newsletter subscribe "
    "subscription signup login popup modal overlay widget toolbar pagination pager search contentinfo complementary".split()
)
CONTENT_WORDS = frozenset("article content post entry story text".split())
# Words that may stand beside such a word in a name inside an article: "related-posts" is furniture, "related-work" isn't.
PART_WORDS = frozenset(
    "area bar block body bottom box btn button buttons container content count form group icon icons inline inner item items "
    "left link links list main message outer panel post posts right row section slot thread title top wrap wrapper".split()
)
# A slot whose text stays the same while the rest of the main text takes this many forms is part of the template.
TEMPLATE_PAGES = 5
# The streams of one host are aligned, and later matched with its wrapper, in so many groups.
GROUPS = 32

# An item of a wrapper: its tokens, the least and greatest number of repeats, whether it may be missing.
Item = tuple[tuple[str, ...], int, int, bool]


def folded(tokens: list[str]) -> list[Item]:
    """The stream as items; equal neighbours, of one to four items, become one repeated group."""
    items: list[Item] = [((t,), 1, 1, False) for t in tokens]
    for size in (1, 2, 3, 4):
        out: list[Item] = []
        i = 0
        while i < len(items):
            unit = items[i : i + size]
            n = 1
            while len(unit) == size and items[i + n * size : i + (n + 1) * size] == unit:
                n += 1
            if n > 1:
                out.append((tuple(t for item in unit for t in item[0] * item[1]), n, n, False))
                i += n * size
            else:
                out.append(items[i])
                i += 1
        items = out
    return items


def _grouped(items: list[Item], other: list[Item]) -> list[Item]:
    """`items` with single tokens joined where they spell a group of `other` once."""
    groups = sorted({i[0] for i in other if len(i[0]) > 1}, key=lambda g: (-len(g), g))
    if not groups:
        return items
    starts: dict[str, list[tuple[str, ...]]] = {}
    for group in groups:
        starts.setdefault(group[0], []).append(group)
    out: list[Item] = []
    i = 0
    while i < len(items):
        for group in starts.get(items[i][0][0], ()):
            part = items[i : i + len(group)]
            if [(x[0], x[2]) for x in part] == [((t,), 1) for t in group] and len({x[3] for x in part}) == 1:
                out.append((group, 1, 1, part[0][3]))
                i += len(group)
                break
        else:
            out.append(items[i])
            i += 1
    return out


def _matcher(wrapper: list[Item], page: list[Item]) -> SequenceMatcher:
    return SequenceMatcher(None, [i[0] for i in wrapper], [i[0] for i in page], autojunk=False)


def aligned(wrapper: list[Item], page: list[Item]) -> list[Item]:
    """The least general wrapper found that also matches `page`."""
    wrapper, page = _grouped(wrapper, page), _grouped(page, wrapper)
    out: list[Item] = []
    for kind, a, b, c, d in _matcher(wrapper, page).get_opcodes():
        if kind == "equal":
            out += [(x[0], min(x[1], y[1]), max(x[2], y[2]), x[3] or y[3]) for x, y in zip(wrapper[a:b], page[c:d], strict=True)]
            continue
        for tokens, low, high, _ in [*wrapper[a:b], *page[c:d]]:
            # One more or one less of the group beside it is a repeat, anything else an optional group.
            if out and out[-1][0] == tokens:
                out[-1] = (tokens, min(low, out[-1][1]), out[-1][2] + high, out[-1][3])
            else:
                out.append((tokens, low, high, True))
    return out


def written_out(wrapper: list[Item]) -> str:
    """The wrapper as text: (tokens)+ repeats, (tokens)? may be missing, # is a text slot."""
    signs = {(False, False): "", (True, False): "+", (False, True): "?", (True, True): "*"}
    return " ".join(f"({' '.join(t)}){signs[high > 1, o]}" if high > 1 or o or len(t) > 1 else t[0] for t, _, high, o in wrapper)


def slots_of(wrapper: list[Item], page: list[Item]) -> list[str]:
    """The wrapper's slot for each token of a page, in page order.

    A group's first and last repeats, as many as every page has, are slots of
    their own; those between them share one.  A token that finds no place in
    the wrapper is known by its path alone.
    """
    page = _grouped(page, wrapper)
    place = {}
    for a, c, n in _matcher(wrapper, page).get_matching_blocks():
        place.update(zip(range(c, c + n), range(a, a + n), strict=True))
    slots = []
    for i, (group, count, _, _) in enumerate(page):
        if i not in place:
            slots += group * count
            continue
        low = wrapper[place[i]][1]
        for r in range(count):
            part = r if r < (low + 1) // 2 else r - count if r >= count - low // 2 else "m"
            slots += [f"{place[i]}.{k}.{part}" for k in range(len(group))]
    return slots


def _words(names: list[str]) -> set[str]:
    return {word for name in names for word in name.split("-")}


def _is_side(path: list[str]) -> bool:
    for i, step in enumerate(path):
        tag, *names = step.split(".")
        in_article = any(s.split(".")[0] == "article" for s in path[:i])
        if tag in SIDE_TAGS or (tag == "header" and not in_article):
            return True
        if in_article:
            # Names in an article may describe its subject: all their words must speak of furniture.
            if any(not SIDE_WORDS.isdisjoint(n.split("-")) and (SIDE_WORDS | PART_WORDS).issuperset(n.split("-")) for n in names):
                return True
            continue
        if tag not in ("html", "body", "main", "article") and not SIDE_WORDS.isdisjoint(_words(names)):
            return True
        if tag == "div" and "header" in _words(names) and CONTENT_WORDS.isdisjoint(_words(names)):
            return True
    return False


def _root(path: list[str]) -> int:
    """How clearly the path lies in the page's main part: 3 article, 2 main, 1 named like content, 0 no sign."""
    tags = {s.split(".")[0] for s in path}
    words = _words([name for s in path for name in s.split(".")[1:]])
    return 3 if "article" in tags else 2 if "main" in tags or "main" in words else int(not CONTENT_WORDS.isdisjoint(words))


@lru_cache(10_000)
def _placed(path: tuple[str, ...]) -> tuple[int, str, int]:
    """Number and path of the open containers, and the block's rank: -1 beside the article, else as `_root`."""
    steps = list(path)
    holders = steps[:-1] if steps and steps[-1].split(".")[0] in BLOCKS else steps
    return len(holders), "/".join(holders), -1 if _is_side(steps) else _root(steps)


def page_slots(page: str) -> tuple[list[str], list[tuple[int, int, str, int]]]:
    """The containers with text of their own, and (container, rank, text, characters in links) of each block."""
    tokens: list[str] = []
    found: list[tuple[int, int, str, int]] = []
    # For each depth, the open container there and its number once it has text.
    opened: list[tuple[str, int | None]] = []
    for path, text, linked in blocks(page):
        depth, holder, rank = _placed(path)
        del opened[depth + 1 :]
        opened += [("", None)] * (depth + 1 - len(opened))
        if opened[depth][0] != holder:
            opened[depth] = (holder, None)
        if text:
            if opened[depth][1] is None:
                opened[depth] = (holder, len(tokens))
                tokens.append(holder)
            found.append((opened[depth][1], rank, text, linked))
    return tokens, found


def _digest(texts: list[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(texts)) - (1 << 63)


def _key(stream: str) -> int:
    return _digest([stream])


_STREAMS = "host string, stream string, key long, pages long, place int, blocks long, chars long, linked long, low long, high long, forms array<long>"
_STREAMS_ARROW = pa.schema(
    [("host", pa.string()), ("stream", pa.string()), ("key", pa.int64()), ("pages", pa.int64()), ("place", pa.int32())]
    + [(c, pa.int64()) for c in ("blocks", "chars", "linked", "low", "high")]
    + [("forms", pa.list_(pa.int64()))]
)


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct streams, and sums for each place in them with text outside <article>, per host and batch."""
    for batch in batches:
        streams: dict[tuple[str, str], int] = {}
        sums: dict[tuple[str, str, int], list] = {}
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            tokens, found = page_slots(page.as_py() or "")
            stream = json.dumps(folded(tokens))
            streams[host, stream] = streams.get((host, stream), 0) + 1
            places: dict[int, list[tuple[int, str, int]]] = {}
            for place, rank, text, linked in found:
                if rank >= 0:
                    places.setdefault(place, []).append((rank, text, linked))
            forms: dict[int, int] = {}
            for place, parts in places.items():
                rank = max(r for r, _, _ in parts)
                if rank not in forms:
                    # The page's main text as far as it ranks no lower, without blocks made of links.
                    forms[rank] = _digest([t for _, r, t, n in found if r >= rank and n <= 0.5 * len(t)])
                key = _digest([t for _, t, _ in parts])
                s = sums.setdefault((host, stream, place), [0, 0, 0, key, key, set()])
                s[:5] = max(s[0], len(parts)), s[1] + sum(len(t) for _, t, _ in parts), s[2] + sum(n for *_, n in parts), min(s[3], key), max(s[4], key)
                if len(s[5]) < TEMPLATE_PAGES:
                    s[5].add(forms[rank])
        rows = [(h, s, None, n, None, None, None, None, None, None, None) for (h, s), n in streams.items()]
        rows += [(h, None, _key(s), None, p, *v[:5], sorted(v[5])) for (h, s, p), v in sums.items()]
        columns = zip(*rows, strict=True) if rows else [[] for _ in _STREAMS_ARROW]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _STREAMS_ARROW, strict=True)], schema=_STREAMS_ARROW)


def _items(text: str) -> list[Item]:
    return [(tuple(t), low, high, o) for t, low, high, o in json.loads(text)]


def _align(group: pd.DataFrame) -> pd.DataFrame:
    """One wrapper from the streams or wrappers of a group, the most frequent first."""
    wrapper: list[Item] | None = None
    for text in group.sort_values(["pages", "items"], ascending=[False, True])["items"]:
        wrapper = _items(text) if wrapper is None else aligned(wrapper, _items(text))
    return pd.DataFrame([(group.host.iloc[0], int(group.pages.sum()), json.dumps(wrapper))], columns=["host", "pages", "items"])


def _locate(streams: pd.DataFrame, wrappers: pd.DataFrame) -> pd.DataFrame:
    """The wrapper's slot for each place of the streams of one host."""
    found = []
    if len(streams):
        wrapper = _items(wrappers["items"].iloc[0])
        for host, stream in streams[["host", "stream"]].itertuples(index=False):
            found += [(host, _key(stream), place, slot) for place, slot in enumerate(slots_of(wrapper, _items(stream)))]
    return pd.DataFrame(found, columns=["host", "key", "place", "slot"])


def _judged(pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Wrappers (host, pages, items), their slots (host, slot, several, verdict) and each stream's slots (host, key, place, slot).

    The verdict is "links", "template" or null.
    """
    rows = written(pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(_streams, _STREAMS), "streams")
    streams = rows.where("place IS NULL").groupBy("host", "stream").agg(F.sum("pages").alias("pages"))
    streams = streams.withColumn("part", F.expr(f"CAST(pmod(xxhash64(stream), {GROUPS}) AS INT)"))
    schema = "host string, pages long, items string"
    parts = streams.withColumnRenamed("stream", "items").groupBy("host", "part").applyInPandas(_align, schema)
    wrappers = written(parts.groupBy("host").applyInPandas(_align, schema), "wrappers")
    copies = wrappers.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))))
    located = streams.groupBy("host", "part").cogroup(copies.groupBy("host", "part"))
    places = written(located.applyInPandas(_locate, "host string, key long, place int, slot string"), "places")
    slots = rows.where("place IS NOT NULL").join(places, ["host", "key", "place"]).groupBy("host", "slot").agg(
        (F.max("blocks") > 1).alias("several"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"),
        F.min("low").alias("low"), F.max("high").alias("high"), F.size(F.array_distinct(F.flatten(F.collect_list("forms")))).alias("forms"),
    )
    verdict = F.when(F.expr("linked > 0.5 * chars"), "links").when(F.expr(f"low = high AND forms >= {TEMPLATE_PAGES}"), "template")
    return wrappers, written(slots.select("host", "slot", "several", verdict.alias("verdict")), "slots"), places


def _shown(items: str, several: list[str] | None) -> str:
    """The wrapper with the last step of each path, and (#)+ for slots of several blocks."""
    many = {tuple(s.split(".")[:2]) for s in several or [] if s.count(".") == 2}
    named = lambda i, k, token: f"{token.rsplit('/', 1)[-1]} {'(#)+' if (str(i), str(k)) in many else '#'}".strip()
    return written_out([(tuple(named(i, k, t) for k, t in enumerate(tokens)), *rest) for i, (tokens, *rest) in enumerate(_items(items))])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """host, pages, wrapper and slots (JSON: "links" or "template" by slot) for every host of `pages` (url, html)."""
    wrappers, slots, _ = _judged(pages)
    known = slots.groupBy("host").agg(
        F.collect_list(F.when(F.col("several"), F.col("slot"))).alias("several"),
        F.to_json(F.map_from_entries(F.collect_list(F.when(F.col("verdict").isNotNull(), F.struct("slot", "verdict"))))).alias("slots"),
    )
    shown = F.udf(lambda items, several: _shown(items, several), "string")("items", "several")
    return wrappers.join(known, "host", "left").select("host", "pages", shown.alias("wrapper"), F.coalesce("slots", F.lit("{}")).alias("slots"))


_PARTS = "array<struct<place: int, rank: int, text: string>>"
_PARTS_ARROW = pa.list_(pa.struct([("place", pa.int32()), ("rank", pa.int32()), ("text", pa.string())]))


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each page that may be main text: those inside <article>, else all that don't stand beside it."""
    for batch in batches:
        keys, parts = [], []
        for page in batch.column(3):
            tokens, found = page_slots(page.as_py() or "")
            least = 3 if any(rank == 3 for _, rank, _, _ in found) else 0
            keys.append(_key(json.dumps(folded(tokens))))
            parts.append([{"place": p, "rank": r, "text": t} for p, r, t, _ in found if r >= least])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(keys, pa.int64()), pa.array(parts, _PARTS_ARROW)], ["page_id", "url", "host", "key", "parts"]
        )


def main_text(parts: list[dict], verdicts: dict[int, str]) -> str:
    """The blocks in the page's best-ranked slots, in page order.

    Outside an article, slots made of links are no text, and template text
    counts only on pages that have no other.
    """
    ranked = []
    for part in parts:
        rank, verdict = part["rank"], verdicts.get(part["place"])
        if rank == 3 or verdict != "links":
            ranked.append((rank - 3 if rank < 3 and verdict == "template" else rank, part["text"]))
    best = max((rank for rank, _ in ranked), default=0)
    return "\n\n".join(text for rank, text in ranked if rank == best)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(p.as_py(), dict(v.as_py() or ())) for p, v in zip(batch.column(2), batch.column(3), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of `pages` (page_id, url, html).

    Blocks are joined by an empty line.  Null html is an empty page, pages
    without article text get an empty text, and pages without a host share
    one wrapper.  Repeated rows stay repeated; other columns are ignored.
    """
    _, slots, places = _judged(pages)
    verdicts = places.join(slots.where("verdict IS NOT NULL"), ["host", "slot"]).groupBy("host", "key").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "verdict"))).alias("verdicts")
    )
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host_of(F.col("url")).alias("host"), "html")
    parts = rows.mapInArrow(_candidates, f"page_id long, url string, host string, key long, parts {_PARTS}")
    return parts.join(written(verdicts, "verdicts"), ["host", "key"], "left").select("page_id", "url", "parts", "verdicts").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long"
    )


def run_extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without menus, notices, comments and other surroundings."""
    return extract_text(read_table(spark, data_dir, "pages"))
