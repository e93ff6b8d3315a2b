"""The main text of web pages, with templates deduced from pages of the same host.

Pages of a host come from few templates.  Tokens (the tags of containers, and blocks of
text) that occur in exactly the same pages equally often form an equivalence class; a
class with enough tokens and pages that encloses other text on each of them is part of a
template.  Its text is not content, inside an article neither; its containers are slots,
and the slot with most other text holds the articles of a host whose markup does not
name them.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import bounded, new_folder
from tidemark.llm.urls import host_of

LEAST_PAGES = 3   # a template shows on so many pages
LEAST_TOKENS = 3  # and has so many tokens

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)"""
                  r"""((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)""", re.S)
_LABEL = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q "
              "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_MAIN = {"article", "main"}
_CONTAINERS = {"article", "main", "div", "section", "td", "body"}
# Elements that never hold content, and words in class, id or role that say the same.
_ASIDE = set("aside button dialog footer form menu nav select svg".split())
_ASIDE_WORDS = set("ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
                   "complementary contentinfo cookie cookies disqus menu modal nav navbar navigation newsletter "
                   "notice notices pager pagination popup promo related search share sharing sidebar social sponsor "
                   "sponsored subscribe toolbar widget".split())
# Those that may hold article elements of their own; all others only describe one that they wrap.
_OTHER_ARTICLES = set("ad ads adv advert advertisement advertising aside comment comments dialog disqus footer menu "
                      "nav popup promo related select sponsor sponsored svg widget".split())
# Classes that say what stands beside an element, not what it is.
_LAYOUT = re.compile(r"(?<![\w-])(?:has|no|with|without)[-_][\w-]+|[\w-]+[-_](?:closed|disabled|enabled|open)(?![\w-])")
_PAGE_WORDS = {"footer", "header", "masthead"}  # may head an article, but then inside it


@dataclass
class Block:
    """A block of text, the container around it, and whether that is in an article."""

    text: str
    slot: str
    main: bool


def _close(stack: list[tuple[str, bool]], tag: str) -> None:
    for k in range(len(stack) - 1, -1, -1):
        if stack[k][0].partition(".")[0] == tag:
            del stack[k:]
            return


def blocks(page: str) -> list[Block]:
    """The page's blocks of text outside menus, forms, adverts, comments and the like.

    Character references are decoded and white space is one space.  Unclosed elements
    end with the page; a tag or comment cut off at the end is dropped.  An article or main
    element counts even if it, or what it stands in, is labelled like a part of the layout.
    """
    found, parts, stack = [], [], []
    skipped, depth, at, wraps = None, 0, 0, False

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            found.append(Block(text, stack[-1][0] if stack else "", any(main for _, main in stack)))

    while tag := _TAG.search(page, at):
        if not skipped:
            parts.append(html.unescape(page[at:tag.start()]))
        at = tag.end()
        if tag[2] is None:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in _RAW and not closing:
            over = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = over.end() if over else len(page)
            continue
        if skipped and wraps and name in _MAIN and not closing:
            skipped = None
        if skipped:
            if name == skipped:
                again = name in ("p", "li", "dt", "dd") and not closing  # these end where the next begins
                depth += -1 if closing or again else 1
                skipped = skipped if depth > 0 else None
                if not again or skipped:
                    continue
            else:
                continue
        if name == "br":
            parts.append(" ")
        elif name not in _INLINE:
            end_block()
        if name in _VOID:
            continue
        if closing:
            _close(stack, name)
            continue
        labels = {k.lower(): v.strip("\"'").lower() for k, v in _LABEL.findall(tag[3])}
        said = set(re.split(r"[^a-z0-9]+", _LAYOUT.sub("", " ".join(labels.values()))))
        inside = any(main for _, main in stack)
        wraps = not inside and not (said | {name}) & _OTHER_ARTICLES
        aside = name in _ASIDE or name == "header" and not inside or bool(said & _ASIDE_WORDS) or (
            not inside and bool(said & _PAGE_WORDS))
        if aside and name not in ("html", "body", "main") and not (wraps and name in _MAIN):
            skipped, depth = name, 1
        elif name in _CONTAINERS:
            stack.append((f"{name}.{labels.get('class', '')}#{labels.get('id', '')}", name in _MAIN))
    if not skipped:
        parts.append(html.unescape(page[at:]))
    end_block()
    return found


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def templates(pages: DataFrame) -> DataFrame:
    """What each host's pages share: host, fixed (hashes of text blocks) and slot.

    Every token's occurrence vector over the pages is summed up in one hash, so that
    equal vectors are found by grouping and no host's pages have to meet in one place.
    Pages of the same text count once.  Copies of an article share its blocks as pages
    share a template, but differ in little else: a class counts if a container of its
    own holds different text, or if at least half of its pages' text is not its own.
    The slot comes from pages without article elements, and is null if there are none.
    """
    def tokens(batches):
        for batch in bounded(batches, "html"):
            rows = []
            for page in batch.column("html").to_pylist():
                found = blocks(page or "")
                named, here = any(b.main for b in found), {}
                for block in found:
                    text = _hash(block.text)
                    own = here.setdefault(f"t{text}", {"times": 0, "size": 0, "text": 0})
                    own["times"] += 1
                    own["size"] += len(block.text)
                    around = here.setdefault(f"s{block.slot}", {"times": 1, "size": 0, "text": 0})
                    around["size"] += 0 if named else len(block.text)
                    around["text"] = _hash(f"{around['text']} {text}")
                rows.append((_hash("\n".join(b.text for b in found)), sum(len(b.text) for b in found),
                             [{"token": token, **values} for token, values in here.items()]))
            digests, lengths, found = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array(digests, pa.int64()), pa.array(lengths, pa.int64()), pa.array(found, kind)],
                ["host", "digest", "length", "tokens"])

    kind = pa.list_(pa.struct([("token", pa.string()), *((c, pa.int64()) for c in ("times", "size", "text"))]))
    distinct = (pages.select(host_of(F.col("url")).alias("host"), "html")
                .mapInArrow(tokens, "host string, digest long, length long, "
                                    "tokens array<struct<token: string, times: long, size: long, text: long>>")
                .dropDuplicates(["host", "digest"]))
    found = (distinct.select("host", "digest", "length", F.inline("tokens")).groupBy("host", "token")
             .agg(F.count("*").alias("pages"), F.bit_xor(F.xxhash64("digest", "times")).alias("vector"),
                  F.sum("size").alias("size"), F.sum("length").alias("length"),
                  (F.min("text") != F.max("text")).alias("differs"))
             .where(F.col("pages") >= LEAST_PAGES))
    is_text = F.col("token").startswith("t")
    classes = found.groupBy("host", "pages", "vector").agg(
        F.collect_list(F.struct("size", "token")).alias("tokens"), F.max("differs").alias("differs"),
        F.sum(F.when(is_text, F.col("size")).otherwise(0)).alias("own"), F.max("length").alias("length"))
    valid = classes.where((F.size("tokens") >= LEAST_TOKENS) & (F.col("differs") | (2 * F.col("own") <= F.col("length"))))
    text = F.when(is_text, F.substring("token", 2, 30).cast("long"))
    slot = F.when(~is_text & (F.col("size") > 0), F.struct("size", F.substring("token", 2, 1 << 20).alias("slot")))
    return (valid.select("host", F.inline("tokens")).groupBy("host")
            .agg(F.collect_list(text).alias("fixed"), F.max(slot)["slot"].alias("slot")))


def _without_template(article: list[Block], repeated: set[int]) -> list[Block]:
    """An article's blocks without the template's at its edges or in containers of their own.

    What a template repeats between an article's own blocks, such as the headings of all
    recipes, belongs to the article.
    """
    own = [k for k, b in enumerate(article) if _hash(b.text) not in repeated]
    slots = {article[k].slot for k in own}
    return [b for b in article[own[0]:own[-1] + 1] if b.slot in slots] if own else []


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page: its article without all around it.

    The article is what article or main elements hold.  Without them it is the text in
    the slot that the host's template has for it, or else all text.  What the template
    repeats is left out, but for what stands between an article's own blocks.  Blocks are joined in page order by one space.  A null page
    and one without such text give an empty text; repeated rows are kept.
    """
    spark, folder = pages.sparkSession, new_folder(pages.sparkSession, "templates")
    templates(pages).write.parquet(folder)  # stored, Spark knows its size and can broadcast a small one
    known = spark.read.parquet(folder)
    id_type = pages.schema["page_id"].dataType.simpleString()

    def extract(batches):
        for batch in bounded(batches, "html"):
            texts = []
            for page, fixed, slot in zip(*(batch.column(c).to_pylist() for c in ("html", "fixed", "slot"))):
                found = blocks(page or "")
                repeated = set(fixed or ())
                if any(b.main for b in found):
                    chosen = _without_template([b for b in found if b.main], repeated)
                else:
                    rest = [b for b in found if _hash(b.text) not in repeated]
                    chosen = [b for b in rest if b.slot == slot] or rest
                texts.append(" ".join(b.text for b in chosen))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return (pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(known, "host", "left")
            .select("page_id", "url", "html", "fixed", "slot")
            .mapInArrow(extract, f"page_id {id_type}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
