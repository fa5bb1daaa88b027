"""Extract the main text of web pages with a two-pass, rule-based block classifier (after Pomikálek, 2011).

The first pass classifies each block independently by length, stop word density and link density.
The second labels the remaining ambiguous blocks from the nearest good or bad block on each side.
Explicit markup is also used: navigation, forms, adverts and similar elements are labeled bad up front, and ambiguous
blocks in a marked-up article are treated more leniently. A class name that only suggests boilerplate can be overridden
by the element's content. If the stop words don't cover the page's language, only length and link density are used.
"""

import re
import string
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from cellweave.llm.frames import annotate, sliced_udf
from cellweave.llm.html_blocks import HEADING_TAGS, Block, parse_text_blocks

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from has have he in is it not of on or she that the they this to was we were "
    "which will with you "
    "aber als auch auf aus bei das dass dem den der des die ein eine für im ist mit nach nicht sich sie sind und "
    "von war wie wird zu "
    "au aux avec ce dans de du elle en est et il la le les mais ne ou par pas pour que qui sont sur un une "
    "al como con del el es las lo los más no para pero por se su una y".split()
)
# Comment section headings in those languages. A comment count or a prompt to reply makes the match unambiguous.
_COMMENT_WORDS_PATTERN = "comments?|kommentare?|commentaires?|comentarios?"
_COMMENT_HEADING_PATTERN = re.compile(
    rf"(?i)(?:(?P<bare>{_COMMENT_WORDS_PATTERN})|(?:\d+|reader) (?:{_COMMENT_WORDS_PATTERN}|replies|responses)"
    rf"|(?:{_COMMENT_WORDS_PATTERN}|replies|responses) \(\d+\)|leave a (?:reply|comment)):?"
)
# Non-Latin and CJK characters. A CJK character carries more information, so it counts as three towards block length.
_NON_LATIN_PATTERN = re.compile("[\u0370-\u1dff\u3040-\ud7ff]")
_CJK_PATTERN = re.compile("[\u3040-\ud7ff]")


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEARLY_GOOD = auto()
    AMBIGUOUS = auto()


LabeledBlock = tuple[Block, Label]
_PROSE_LABELS = (Label.GOOD, Label.NEARLY_GOOD)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.33
    max_article_link_density: float = 0.8

    def main_text(self, html: str) -> str:
        """Return the text of a page's good blocks, one per line."""
        blocks = parse_text_blocks(html)
        text = self._good_text(blocks) or self._good_text(blocks, hints=False)
        return text or self._good_text(self._unwrapped(blocks))

    def _unwrapped(self, blocks: list[Block]) -> list[Block]:
        """Recover blocks from boilerplate elements that contain an ``h1`` and good text, as these wrap the page."""
        unflagged_blocks = [
            replace(block, element=replace(block.element, furniture=0))
            for block in blocks
        ]
        ids_with_title = {
            block.element.furniture
            for block in blocks
            if block.element.block_tag == "h1"
        }
        ids_with_good_text = {
            block.element.furniture
            for block, unflagged in zip(blocks, unflagged_blocks)
            if self.label(unflagged) is Label.GOOD
        }
        wrapper_ids = ids_with_title & ids_with_good_text
        return [
            unflagged
            for block, unflagged in zip(blocks, unflagged_blocks)
            if block.element.furniture in wrapper_ids
        ]

    def _good_text(self, blocks: list[Block], hints: bool = True) -> str:
        labeled_blocks = [(block, self.label(block)) for block in blocks]
        if self._is_foreign(labeled_blocks):
            labeled_blocks = [
                (block, self.label(block, by_stop_words=False)) for block in blocks
            ]
        labeled_blocks = _filter_comment_sections(
            _filter_suspected_boilerplate(labeled_blocks) if hints else labeled_blocks
        )
        article_blocks = _select_article_blocks(labeled_blocks)
        return "\n".join(
            block.text
            for block in _resolve_ambiguous_blocks(
                article_blocks or _trim_before_title(labeled_blocks),
                in_article=bool(article_blocks),
            )
        )

    def _is_foreign(self, labeled_blocks: list[LabeledBlock]) -> bool:
        """Return whether most text in the longer blocks lacks stop words, indicating an unsupported language."""
        prose_length = sum(
            len(block.text) for block, label in labeled_blocks if label in _PROSE_LABELS
        )
        candidate_lengths = (
            len(block.text)
            for block, _ in labeled_blocks
            if self.label(block, by_stop_words=False) in _PROSE_LABELS
        )
        return sum(candidate_lengths) > 2 * prose_length

    def label(self, block: Block, by_stop_words: bool = True) -> Label:
        """Classify a block independently of its neighbours (first pass)."""
        in_article = block.element.in_article
        max_link_density = (
            self.max_article_link_density if in_article else self.max_link_density
        )
        is_title = in_article and block.element.block_tag == "h1"
        if block.element.furniture or (
            block.link_density > max_link_density and not is_title
        ):
            return Label.BAD
        if not in_article and "\N{COPYRIGHT SIGN}" in block.text:
            return Label.BAD
        is_latin = block.text.isascii() or 2 * len(
            _NON_LATIN_PATTERN.sub("", block.text)
        ) > len(block.text)
        length = (
            len(block.text)
            if is_latin
            else 3 * len(block.text) - 2 * len(_CJK_PATTERN.sub("", block.text))
        )
        if length < self.short_length:
            return Label.AMBIGUOUS
        stop_density = (
            self._stop_density(block.text) if by_stop_words and is_latin else 1.0
        )
        if stop_density >= self.high_stop_density and length >= self.long_length:
            return Label.GOOD
        if stop_density >= self.low_stop_density:
            return Label.NEARLY_GOOD
        # Code and tables have few stop words but may still belong to the surrounding text.
        return Label.AMBIGUOUS if in_article or not block.link_density else Label.BAD

    def _stop_density(self, text: str) -> float:
        words = text.lower().split()
        return sum(
            word.strip(string.punctuation) in self.stop_words for word in words
        ) / len(words)


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the main content of the full ``html``, stripped of markup and boilerplate.

    Blocks are joined with newlines in page order. Null or empty pages and pages without main content yield
    an empty string, and malformed HTML is parsed on a best-effort basis. Rows are processed independently, so
    duplicate rows and nulls in other columns are allowed. Other columns pass through, except that an existing
    ``text`` is overwritten. Empty input produces empty output.
    """
    extract_udf = sliced_udf(
        lambda batch: [rules.main_text(html) for html in batch.to_pylist()], "string"
    )
    return annotate(
        pages,
        lambda html_col: struct(extract_udf(html_col).alias("text")),
        column="html",
    )


def _mark_as_boilerplate(block: Block) -> LabeledBlock:
    return (
        replace(
            block, element=replace(block.element, furniture=block.element.block_no or 1)
        ),
        Label.BAD,
    )


def _filter_suspected_boilerplate(
    labeled_blocks: list[LabeledBlock],
) -> list[LabeledBlock]:
    """Mark elements whose names suggest boilerplate, unless they have a good block or both prose and a heading."""
    suspects = [
        (block.element, label)
        for block, label in labeled_blocks
        if block.element.suspect
    ]
    ids_with_heading = {
        element.suspect for element, _ in suspects if element.block_tag in HEADING_TAGS
    }
    ids_with_prose = {
        element.suspect for element, label in suspects if label in _PROSE_LABELS
    }
    content_ids = (
        {0}
        | {element.suspect for element, label in suspects if label is Label.GOOD}
        | (ids_with_prose & ids_with_heading)
    )
    return [
        (
            (block, label)
            if block.element.suspect in content_ids
            else _mark_as_boilerplate(block)
        )
        for block, label in labeled_blocks
    ]


def _filter_comment_sections(labeled_blocks: list[LabeledBlock]) -> list[LabeledBlock]:
    """Mark comment sections as boilerplate, up to the next same- or higher-level heading or the container's end."""
    result = []
    seen_prose = False
    heading_tag = None
    section_depth = 0
    for (block, label), (next_block, _) in zip(
        labeled_blocks, [*labeled_blocks[1:], (None, None)]
    ):
        tag = block.element.block_tag
        if heading_tag and (
            block.shared_depth < section_depth
            or (tag in HEADING_TAGS and tag <= heading_tag)
        ):
            heading_tag = None
        if (
            seen_prose
            and not heading_tag
            and tag in HEADING_TAGS
            and _is_comment_heading(block, next_block)
        ):
            heading_tag = tag
            section_depth = next_block.shared_depth if next_block else 0
        seen_prose |= label in _PROSE_LABELS
        result.append(_mark_as_boilerplate(block) if heading_tag else (block, label))
    return result


def _is_comment_heading(heading: Block, next_block: Block | None) -> bool:
    """Return whether a heading starts a comment section. A plain "Comments" among body paragraphs does not."""
    if not (match := _COMMENT_HEADING_PATTERN.fullmatch(heading.text)):
        return False
    in_body_text = (
        next_block and next_block.element.parent_no == heading.element.parent_no
    )
    in_body_text = (
        in_body_text
        and next_block.element.block_tag == "p"
        and next_block.shared_depth == heading.shared_depth
    )
    return not (match["bare"] and in_body_text)


def _trim_before_title(labeled_blocks: list[LabeledBlock]) -> list[LabeledBlock]:
    """Drop blocks before the ``h1`` unless one is good. If no prose remains, label the lead paragraph good."""
    for index, (block, label) in enumerate(labeled_blocks[:-1]):
        if label is Label.GOOD:
            break
        next_block, next_label = labeled_blocks[index + 1]
        if block.element.block_tag == "h1" and Label.BAD not in (label, next_label):
            is_lead_paragraph = (
                next_block.element.block_tag == "p"
                and next_block.element.parent_no == block.element.parent_no
            )
            if is_lead_paragraph and not any(
                later_label in _PROSE_LABELS
                for _, later_label in labeled_blocks[index:]
            ):
                next_label = Label.GOOD
            return [
                labeled_blocks[index],
                (next_block, next_label),
                *labeled_blocks[index + 2 :],
            ]
    return labeled_blocks


def _select_article_blocks(labeled_blocks: list[LabeledBlock]) -> list[LabeledBlock]:
    """Return the blocks of the marked-up article, or an empty list if it is only a teaser next to the main text.

    If there are several article elements, the one with the ``h1`` is used. Boilerplate inside the article is
    dropped so that it doesn't affect the labels of neighbouring blocks.
    """
    article_blocks = [
        (block, label)
        for block, label in labeled_blocks
        if block.element.in_article and not block.element.furniture
    ]
    if title := next(
        (block for block, _ in article_blocks if block.element.block_tag == "h1"), None
    ):
        main_article_blocks = [
            (block, label)
            for block, label in article_blocks
            if block.element.article_no == title.element.article_no
        ]
        return (
            main_article_blocks
            if title.element.article_no and len(main_article_blocks) > 1
            else article_blocks
        )
    article_length = sum(
        len(block.text) for block, label in article_blocks if label is not Label.BAD
    )
    outside_length = sum(
        len(block.text)
        for block, label in labeled_blocks
        if label is Label.GOOD and not block.element.in_article
    )
    return article_blocks if 4 * article_length > outside_length else []


def _resolve_ambiguous_blocks(
    labeled_blocks: list[LabeledBlock], in_article: bool
) -> list[Block]:
    """Keep good blocks, and keep or drop undecided blocks based on their nearest good or bad neighbours.

    A missing neighbour at either end counts as good for a marked-up article and as bad for a whole page.
    """
    if all(label is not Label.GOOD for _, label in labeled_blocks):
        labeled_blocks = [
            (block, Label.GOOD if label is Label.NEARLY_GOOD else label)
            for block, label in labeled_blocks
        ]

    def should_keep(
        block: Block, label: Label, *neighbours: LabeledBlock | None
    ) -> bool:
        if label in (Label.GOOD, Label.BAD):
            return label is Label.GOOD
        good_before, good_after = (
            in_article if neighbour is None else neighbour[1] is Label.GOOD
            for neighbour in neighbours
        )
        if in_article:
            return good_before or good_after or label is Label.NEARLY_GOOD
        if label is Label.NEARLY_GOOD:
            return good_before or good_after
        is_heading = block.element.block_tag in HEADING_TAGS
        has_good_sibling = any(
            neighbour
            and neighbour[1] is Label.GOOD
            and _are_sibling_paragraphs(block, neighbour[0])
            for neighbour in neighbours
        )
        return (good_after and (good_before or is_heading)) or has_good_sibling

    neighbour_pairs = zip(
        _find_previous_decided_blocks(labeled_blocks),
        _find_previous_decided_blocks(labeled_blocks[::-1])[::-1],
    )
    return [
        block
        for (block, label), neighbours in zip(labeled_blocks, neighbour_pairs)
        if should_keep(block, label, *neighbours)
    ]


def _find_previous_decided_blocks(
    labeled_blocks: list[LabeledBlock],
) -> list[LabeledBlock | None]:
    """Return the nearest preceding good or bad block for each block, or ``None`` where there is none."""
    last_decided, result = None, []
    for block, label in labeled_blocks:
        result.append(last_decided)
        if label in (Label.GOOD, Label.BAD):
            last_decided = (block, label)
    return result


def _are_sibling_paragraphs(block: Block, other: Block) -> bool:
    are_paragraphs = block.element.block_tag in (
        "p",
        "pre",
        "blockquote",
    ) and other.element.block_tag in ("p", "h1")
    return are_paragraphs and block.element.parent_no == other.element.parent_no
