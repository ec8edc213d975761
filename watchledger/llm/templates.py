"""Main-text extraction by inferring each host's template (Arasu and Garcia-Molina, SIGMOD 2003).

A token is an element in its role, or a text block within such an element. Tokens that occur equally
often on every page of a host come from the same template fragment and form an equivalence class.
The template consists of the large, frequent classes that are consistently ordered and properly
nested. The remaining text fills its slots, and the slot with the most prose is the article.

Occurrence vectors are compared by a digest that is partially aggregated before the shuffle, so a
host's pages never have to be in the same partition.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from watchledger.llm.batches import apply_row_udf, sanitize_text, expand_struct
from watchledger.llm.markup import HEADING_TAGS, Element, TextBlock, parse_page
from watchledger.operators.keyed import first_per_key
from watchledger.operators.skew import salted_join
from watchledger.scratch import materialize_with_cleanup, materialize

_TOKENS_SCHEMA = (
    "page long, sequence array<long>, "
    "tokens array<struct<token: long, n: int, owner: long, weight: float>>"
)

# Score multipliers for a container that is in an article element or holds a landmark, and for one
# that the template repeats, followed by the link density above which an element is a menu.
_LANDMARK_BONUS = 3.0
_RECORD_DISCOUNT = 0.25
_MENU_LINK_DENSITY = 0.6

# Approximate cost of one page in ordinary rows, used to size salted joins.
_ROWS_PER_PAGE = 100


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for including an equivalence class in a host's template.

    Attributes:
        min_pages, min_share: Minimum number and fraction of the host's distinct articles that
            contain the class. The fraction also limits a template to the size of a few average
            pages, however large the host.
        min_tokens: Minimum class size. At least one of its tokens must be markup.
        min_valid: Minimum fraction of its pages on which the class is consistently ordered and
            properly nested.
        min_pages_amid_prose: Minimum number of pages containing a text of a valid class for that
            text to be dropped even when it is among the article's paragraphs or is its headline.
            A few pages may share such a text by chance.
    """

    min_pages: int = 3
    min_share: float = 0.3
    min_tokens: int = 2
    min_valid: float = 0.9
    min_pages_amid_prose: int = 6


def infer_templates(
    pages: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Infer a template from the pages (``url``, ``html``) of each ``host`` that has one.

    ``markup`` maps each template element's token to the mean weight of the text in that element's
    slot. ``fixed_text`` maps each template text's token to whether it has enough support to be
    dropped even from within the article.
    """

    def infer() -> DataFrame:
        host_pages = pages.select(
            _host_column(), sanitize_text("html").alias("html")
        ).where("host is not null")
        parsed = expand_struct(
            host_pages, apply_row_udf(_tokenise_page, _TOKENS_SCHEMA, "html")
        ).drop("html")
        tokenised = materialize_with_cleanup(
            pages.sparkSession,
            lambda: first_per_key(parsed, ["host", "page"], ["sequence"]),
        )
        vectors = materialize(_build_occurrence_vectors(tokenised))
        classes = materialize(_find_equivalence_classes(vectors, tokenised, config))
        return _build_templates(
            _filter_valid_classes(classes, tokenised, config), vectors, config
        )

    return materialize_with_cleanup(pages.sparkSession, infer)


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each row.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by a blank line. The output excludes scripts and styles, the semantic HTML
    elements for menus, headers, footers, sidebars and forms, fixed template text, and all slots
    other than the article's.

    A name such as ``ad-slot`` or ``comments`` drops an element only if the entire name indicates
    boilerplate, and never drops the slot that the template identifies as the article. An id missing
    from the template is treated as article content. A page without a template, because its host is
    small or its ``url`` is null, is extracted using only its own structure and names.

    Null, empty or textless ``html`` yields empty text, and very long pages are not truncated.
    Duplicate rows get identical text, and ties between containers go to the first. Other columns
    are dropped regardless of their names, and empty input yields empty output.
    """
    rows = pages.select("page_id", "url", "html", _host_column())
    text = _apply_page_udf(
        _extract_page_text, "string", sanitize_text("html"), "markup", "fixed_text"
    )
    return (
        _join_on_host(rows, templates, "left", "page_id, url")
        .select("page_id", "url", text.alias("text"))
        .withColumn("n_chars", length("text").cast("long"))
    )


def _join_on_host(
    rows: DataFrame, by_host: DataFrame, how: str, salt_from: str
) -> DataFrame:
    """Join per-host data, salting the largest hosts to spread their rows across tasks."""
    return salted_join(rows, by_host, "host", how, salt_from, row_weight=_ROWS_PER_PAGE)


def _apply_page_udf(
    func: Callable, schema: str, page_col: str | Column, *host_cols: str
) -> Column:
    """Apply ``func`` to each page and its host's values, which are deserialised once per batch."""
    result_type = to_arrow_type(DataType.fromDDL(schema))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        hosts, pages, *host_arrays = arrays
        row_by_host = {host: row for row, host in enumerate(hosts.to_pylist())}
        host_args = {
            host: [values[row].as_py() for values in host_arrays]
            for host, row in row_by_host.items()
        }
        results = (
            func(page.as_py(), *host_args[host.as_py()])
            for page, host in zip(pages, hosts)
        )
        return pa.array(results, result_type)

    return arrow_udf(process_batch, schema).asNondeterministic()(
        "host", page_col, *host_cols
    )


def _host_column() -> Column:
    hostname = regexp_extract(
        "url", r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return nullif(lower(hostname), lit("")).alias("host")


def _tokenise_page(html: str) -> tuple:
    """Return a page's article hash, token sequence and per-token statistics.

    The hash is used to deduplicate pages, as a repeated article would look like template text.
    """
    page = parse_page(html)
    sequence = [item.token for item in page]
    blocks_by_token = {item.token: item for item in page if isinstance(item, TextBlock)}
    tokens = [
        (
            (token, n, block.parent.owner.token, n * block.weight)
            if (block := blocks_by_token.get(token))
            else (token, n, None, None)
        )
        for token, n in Counter(sequence).items()
    ]
    return (
        xxh3_64_intdigest(_extract_article(page, {}, set()).encode()) >> 1,
        sequence,
        tokens,
    )


def _build_occurrence_vectors(tokenised: DataFrame) -> DataFrame:
    return (
        tokenised.selectExpr("host", "page", "inline(tokens)")
        .groupBy("host", "token")
        .agg(
            expr("count(*) as support"),
            expr("bit_xor(xxhash64(page, n)) as vector"),
            expr("sum(n) as occurrences"),
            expr("min(owner) as owner"),
            expr("sum(weight) as weight"),
        )
    )


def _find_equivalence_classes(
    vectors: DataFrame, tokenised: DataFrame, config: TemplateConfig
) -> DataFrame:
    return (
        vectors.where(col("support") >= config.min_pages)
        .transform(
            _join_on_host,
            materialize(tokenised.groupBy("host").count()),
            "inner",
            "token",
        )
        .where(col("support") >= config.min_share * col("count"))
        .groupBy("host", "vector", "support")
        .agg(
            expr("collect_list(token) as members"),
            expr("any(owner is null) as has_markup"),
        )
        .where(f"has_markup and size(members) >= {config.min_tokens}")
        .drop("has_markup")
    )


def _filter_valid_classes(
    classes: DataFrame, tokenised: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Keep classes that are consistently ordered and properly nested on nearly all their pages."""
    by_host = classes.groupBy("host").agg(
        collect_list(struct("vector", "support", "members")).alias("classes")
    )
    orders = _apply_page_udf(
        _hash_class_orders,
        "array<struct<vector: long, order: long>>",
        "sequence",
        "classes",
    )
    agreement_counts = (
        _join_on_host(tokenised, materialize(by_host), "inner", "page")
        .select("host", orders.alias("orders"))
        .selectExpr("host", "inline(orders)")
        .groupBy("host", "vector", "order")
        .count()
        .groupBy("host", "vector")
        .agg(F.max("count").alias("agreeing"))
    )
    return classes.join(agreement_counts, ["host", "vector"]).where(
        col("agreeing") >= config.min_valid * col("support")
    )


def _hash_class_orders(
    sequence: list[int], classes: list[dict]
) -> list[tuple[int, int]]:
    """Hash the token order of each class that is valid on one page.

    A class is ordered if its tokens appear as repetitions of one permutation. Two classes nest if
    an occurrence that begins between two tokens of the other also ends there. When two classes
    cross, the one with fewer pages is invalid, or on a tie the one with fewer tokens.
    """
    rank_by_token = {
        token: (eq_class["support"], len(eq_class["members"]), eq_class["vector"])
        for eq_class in classes
        for token in eq_class["members"]
    }
    tokens_by_rank = defaultdict(list)
    for token in filter(rank_by_token.__contains__, sequence):
        tokens_by_rank[rank_by_token[token]].append(token)
    orders = {rank: tokens[: rank[1]] for rank, tokens in tokens_by_rank.items()}
    ordered = {
        r
        for r, tokens in tokens_by_rank.items()
        if tokens == orders[r] * (len(tokens) // r[1])
    }

    open_classes = []
    progress = Counter()
    crossing = set()
    for rank in filter(ordered.__contains__, map(rank_by_token.get, sequence)):
        if not progress[rank]:
            open_classes.append(rank)
        crossing.update(
            min(rank, inner) for inner in open_classes[open_classes.index(rank) + 1 :]
        )
        progress[rank] = (progress[rank] + 1) % rank[1]
        if not progress[rank]:
            open_classes.remove(rank)
    return [(rank[2], hash(tuple(orders[rank]))) for rank in ordered - crossing]


def _build_templates(
    classes: DataFrame, vectors: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Aggregate each host's classes into a template, weighting slots by their non-template text."""
    members = materialize(classes.selectExpr("host", "explode(members) as token"))
    slot_weights = (
        vectors.where("weight > 0")
        .join(members, ["host", "token"], "left_anti")
        .groupBy("host", col("owner").alias("token"))
        .agg(F.sum("weight").alias("filling"))
    )
    discount = f"if(occurrences > 1.1 * support, {_RECORD_DISCOUNT}, 1)"
    fixed_entry = f"if(owner is null, null, struct(token, support >= {config.min_pages_amid_prose}))"
    slot_entry = f"struct(token, coalesce(filling, 0) / support * {discount})"
    return (
        vectors.join(members, ["host", "token"], "left_semi")
        .join(slot_weights, ["host", "token"], "left")
        .groupBy("host")
        .agg(
            expr(
                f"map_from_entries(collect_list(if(owner is null, {slot_entry}, null))) as markup"
            ),
            expr(f"map_from_entries(collect_list({fixed_entry})) as fixed_text"),
        )
    )


def _extract_page_text(
    html: str, markup: list[tuple] | None, fixed_text: list[tuple] | None
) -> str:
    page = parse_page(html)
    is_confident = dict(fixed_text or ())
    blocks = [item for item in page if isinstance(item, TextBlock)]
    prose_parents = {
        block.parent.token for block in blocks if block.token not in is_confident
    }
    fixed_tokens = {
        block.token
        for block in blocks
        if block.token in is_confident
        and (
            is_confident[block.token]
            or block.parent.token not in prose_parents
            and block.parent.tag != "h1"
        )
    }
    return _extract_article(page, dict(markup or ()), fixed_tokens)


def _extract_article(
    page: list[Element | TextBlock], slots: dict[int, float], fixed_tokens: set[int]
) -> str:
    """Return the text of the highest-scoring slot, its headline and anything between them."""
    content_weight = Counter()
    fixed_weight = Counter()
    top_slot = max(slots, key=slots.get, default=None)
    for item in page:
        if not isinstance(item, TextBlock) or item.parent.furniture:
            continue
        if not item.parent.labelled or item.parent.owner.token == top_slot:
            content_weight[item.parent.owner] += item.weight * (
                item.token not in fixed_tokens
            )
            fixed_weight[item.parent.owner] += item.weight * (
                item.token in fixed_tokens
            )
    if not content_weight:
        return ""

    def score_container(container: Element) -> float:
        has_bonus = container.parent and (container.article or container.landmarks)
        return slots.get(container.token, content_weight[container]) * (
            _LANDMARK_BONUS if has_bonus else 1
        )

    body = max(content_weight, key=score_container)
    if 2 * fixed_weight[body] > slots.get(body.token, 0):
        # Too much fixed text to be boilerplate: the host serves near-duplicates of one article.
        body_items = (page[index] for index in body.inside)
        fixed_tokens = fixed_tokens - {
            item.token
            for item in body_items
            if item.parent and item.parent.owner is body
        }
    return "\n\n".join(_iter_slot_texts(page, body, slots, fixed_tokens))


def _find_article_range(page: list[Element | TextBlock], body: Element) -> range:
    """Return the index range of the enclosing article element, or of the body and its headline."""
    if body.article:
        return body.article.inside
    preceding = (
        reversed(page[: body.inside.start]) if "h1" not in body.landmarks else ()
    )
    for item in preceding:
        if isinstance(item, Element) and item.chars and not item.furniture:
            is_adjacent = (
                item.parent is body.parent and item.inside.stop == body.inside.start
            )
            if item.tag == "h1" or item.tag in HEADING_TAGS and is_adjacent:
                return range(item.inside.start, body.inside.stop)
    return body.inside


def _iter_slot_texts(
    page: list[Element | TextBlock],
    body: Element,
    slots: dict[int, float],
    fixed_tokens: set[int],
) -> Iterator[str]:
    """Yield the texts in the article's range, skipping template text and boilerplate elements.

    An element is boilerplate if its name marks it as such, it is a menu, or it starts with a fixed
    template caption such as "Comments".
    """
    article_range = _find_article_range(page, body)
    skip_to = article_range.start
    for index in article_range:
        item = page[index]
        if index < skip_to:
            continue
        if isinstance(item, TextBlock):
            if not item.parent.furniture and item.token not in fixed_tokens:
                yield item.text
        elif body.inside.start not in item.inside and item.tag not in HEADING_TAGS:
            may_be_menu = (
                item.token in slots or not item.article and not item.parent.owner.parent
            )
            is_link_heavy = (
                item.tag != "p" and item.link_chars > _MENU_LINK_DENSITY * item.chars
            )
            has_caption = (
                item.token in slots
                and item.owner is item
                and _first_text_token(page, item) in fixed_tokens
            )
            has_content_id = (
                item.labelled_by == "id" and slots and item.token not in slots
            )
            has_boilerplate_name = item.labelled_by and not has_content_id
            if (
                has_boilerplate_name
                or "h1" not in item.landmarks
                and (may_be_menu and is_link_heavy or has_caption)
            ):
                skip_to = item.inside.stop


def _first_text_token(page: list[Element | TextBlock], element: Element) -> int | None:
    return next(
        (
            page[index].token
            for index in element.inside
            if isinstance(page[index], TextBlock)
        ),
        None,
    )
