"""Invoice cards from saved portal pages.

Each page is parsed once, on the executors, with the standard library's
HTML parser inside ``mapInArrow``: Arrow batches in, Arrow batches out, no
per-row serialisation. The result holds the raw texts only; typing them is
``operators.pages.card_normalize``, which runs as JVM expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from .. import schemas

# Elements that never hold content, so they never wait for an end tag.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


# A start tag with no attribute but a class, and an end tag, as nearly all are written.
_START = re.compile(r'<([a-z][a-z0-9]*)(?: class="([^"&]*)")?>')
_END = re.compile(r"</([a-z][a-z0-9]*)>")
# Elements whose content the parser reads as text.
_TEXT = frozenset("script style textarea title xmp iframe noembed noframes noscript plaintext".split())


@lru_cache(4096)
def _classes(class_attr: str | None) -> frozenset[str]:
    return frozenset((class_attr or "").split())


class _Node:
    __slots__ = ("tag", "classes", "class_attr", "children")

    def __init__(self, tag: str, class_attr: str | None):
        self.tag = tag
        self.class_attr = class_attr
        self.classes = _classes(class_attr)
        self.children: list = []

    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                out.append(n)
            else:
                stack.extend(reversed(n.children))
        return "".join(out)

    def iter(self) -> Iterator["_Node"]:
        """Descendant elements in document order (self excluded)."""
        stack = list(reversed([c for c in self.children if isinstance(c, _Node)]))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed([c for c in n.children if isinstance(c, _Node)]))


class _TreeBuilder(HTMLParser):
    """A forgiving DOM: unknown end tags are ignored, unclosed ones are closed.

    ``dates`` lists the date elements in document order, each with its card.
    Nodes don't know their parents, so a page's tree is freed as soon as it
    has been read. Plainly written tags skip the parser's search for
    attributes.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Node("#root", None)]
        self.dates: list[tuple[_Node, _Node | None]] = []

    def _add(self, tag: str, class_attr: str | None) -> _Node:
        node = _Node(tag, class_attr)
        self.open[-1].children.append(node)
        if "card-billing__date" in node.classes:
            self.dates.append((node, next((n for n in reversed(self.open) if "card-billing" in n.classes), None)))
        return node

    def _start(self, tag: str, class_attr: str | None) -> None:
        node = self._add(tag, class_attr)
        if tag not in _VOID:
            self.open.append(node)

    def updatepos(self, i, j):
        return j  # nobody asks for line numbers

    def parse_starttag(self, i):
        plain = _START.match(self.rawdata, i)
        if plain is None or plain[1] in _TEXT:
            return super().parse_starttag(i)
        self._start(*plain.groups())
        return plain.end()

    def parse_endtag(self, i):
        plain = _END.match(self.rawdata, i)
        if plain is None or plain[1] in _TEXT or self.cdata_elem is not None:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1])
        return plain.end()

    def handle_starttag(self, tag, attrs):
        self._start(tag, next((v or "" for k, v in attrs if k == "class"), None))

    def handle_startendtag(self, tag, attrs):
        self._add(tag, next((v or "" for k, v in attrs if k == "class"), None))

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def _clean(text: str | None) -> str | None:
    return None if text is None else text.strip()


def parse_cards(html: str) -> list[tuple]:
    """Raw texts of every invoice card on one page, in document order.

    One tuple per element whose class list holds ``card-billing__date``:
    ``(card_pos, mes_texto, ano_texto, situacao_class, valor_texto,
    vencimento_texto)``. The card is the nearest enclosing element whose
    class list holds ``card-billing``; a missing element gives ``None``.
    """
    if not html or "card-billing__date" not in html:
        return []
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    out = []
    for pos, (el, card) in enumerate(b.dates):
        ps = [n for n in el.iter() if n.tag == "p"]
        mes = _clean(ps[0].text()) if ps else None
        ano = _clean(ps[-1].text()) if ps else None
        top = valor = venc = None
        if card is not None:
            price = None
            for n in card.iter():
                if top is None and "card-billing__top" in n.classes:
                    top = n.class_attr
                if price is None and "card-billing__price" in n.classes:
                    price = n
                if "font-bold" in n.classes:
                    venc = n
            if price is not None:
                for n in price.iter():
                    if n.tag == "div" and "min-w-" in (n.class_attr or ""):
                        valor = _clean(n.text())
                        break
            venc = _clean(venc.text()) if venc is not None else None
        out.append((pos, mes, ano, top, valor, venc))
    return out


_OUT_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("cnpj_geradora", pa.string()),
        ("nova_uc", pa.string()),
        ("card_pos", pa.int64()),
        ("mes_texto", pa.string()),
        ("ano_texto", pa.string()),
        ("situacao_class", pa.string()),
        ("valor_texto", pa.string()),
        ("vencimento_texto", pa.string()),
    ]
)


# Pages held as Python objects at one time.
_PAGES_AT_ONCE = 200


def _cards_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _PAGES_AT_ONCE):
            cols = {name: [] for name in _OUT_SCHEMA.names}
            data = batch.slice(start, _PAGES_AT_ONCE).to_pydict()
            for pid, gen, uc, html in zip(data["page_id"], data["cnpj_geradora"], data["nova_uc"], data["html"]):
                for card in parse_cards(html):
                    cols["page_id"].append(pid)
                    cols["cnpj_geradora"].append(gen)
                    cols["nova_uc"].append(uc)
                    for name, value in zip(_OUT_SCHEMA.names[3:], card):
                        cols[name].append(value)
            yield pa.RecordBatch.from_pydict(cols, schema=_OUT_SCHEMA)


def card_extract(pages: DataFrame) -> DataFrame:
    """One row per invoice card of every page given: the card's raw texts.

    Pages without cards give no rows. Pages are parsed where they are read,
    so their html is never shuffled; only the four columns the parser needs
    leave the JVM, in batches that keep the Python workers small.
    """
    pages.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return pages.select("page_id", "cnpj_geradora", "nova_uc", "html").mapInArrow(_cards_of_batches, schemas.RAW_CARDS)
