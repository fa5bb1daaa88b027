"""Block classification and boilerplate removal on synthetic pages, with and without semantic markup."""

import re
import time

import pytest

from cellweave.llm.html_blocks import parse_text_blocks
from cellweave.llm.main_text import BlockRules, Label

LONG_PARAGRAPH = (
    "The river rose in the night, and by morning it was at the doors of the houses on the low side of town. "
    * 2
)
LONG_PARAGRAPH += "It was the end."
MEDIUM_PARAGRAPH = (
    "It was the first time that the bridge had to be closed to all of the traffic."
)
KEYWORDS = "cheap flights hotels cars cruises deals offers tickets tours visas insurance luggage maps guides"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">All of the news of the day</a></ul>'


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a<b>b</b> <i>c\n\t d</i><p>e<br>f<br> <br>g", ["ab c d", "e f", "g"]),
        (
            "<p>&lt;p&gt; &amp;lt; &eacute;&#233;&#xE9; &bogus; 1 < 2 &#000000000065;",
            ["<p> &lt; ééé &bogus; 1 < 2 A"],
        ),
        (
            '<title>t</title><script>"</p><p>no"</script><style>p{}</style><!-- <p>no -->yes<?pi?>',
            ["yes"],
        ),
        (
            "<P TITLE='a>b'>one</DIV></p><table><tr><td>two<td>three</table>",
            ["one", "two", "three"],
        ),
        (
            "<p hidden>no<p style='display: none'>no<p>a<svg><text>no</text></svg><svg/><button>no</button>b",
            ["ab"],
        ),
        ("<p>text<span class=ad-label>Advert</span><!-- never closed <p>no", ["text"]),
    ],
)
def test_parses_html_into_text_blocks(page, texts):
    assert [block.text for block in parse_text_blocks(page)] == texts


def test_first_pass_classifies_by_length_stop_words_and_link_density():
    page = f"<p>{LONG_PARAGRAPH}<p>{MEDIUM_PARAGRAPH}<p>Short.<p>{KEYWORDS} <a href=x>go</a><p><a href=x>{LONG_PARAGRAPH}</a>"
    labels = [BlockRules().label(block) for block in parse_text_blocks(page)]
    assert labels == [
        Label.GOOD,
        Label.NEARLY_GOOD,
        Label.AMBIGUOUS,
        Label.BAD,
        Label.BAD,
    ]


def test_short_blocks_inherit_neighbor_labels_without_markup_hints():
    page = f"""<div>Town Courier</div>{NAV_LINKS_HTML}<div>Log in</div>
        <div><h1>Flood</h1><p>{LONG_PARAGRAPH}<div>Why?</div><p>{LONG_PARAGRAPH}<div>{MEDIUM_PARAGRAPH}</div><p>Nobody knows.</div>
        <div>Back to top</div>{NAV_LINKS_HTML}<div>{MEDIUM_PARAGRAPH}</div><div>&copy; {LONG_PARAGRAPH}</div>"""
    assert BlockRules().main_text(page).split("\n") == [
        "Flood",
        LONG_PARAGRAPH,
        "Why?",
        LONG_PARAGRAPH,
        MEDIUM_PARAGRAPH,
        "Nobody knows.",
    ]


def test_article_element_keeps_atypical_blocks_and_drops_boilerplate():
    page = f"""<body class="has-sidebar nav-open"><header><h1>Site</h1></header><div>{LONG_PARAGRAPH}</div>
        <article class="post tag-social"><header><h1><a href=/flood>Flood</a></h1></header>
        <div class=adSlot>{LONG_PARAGRAPH}</div><p>Yes.<aside>{LONG_PARAGRAPH}</aside><p>{KEYWORDS}<p>See <a href=x>the map</a>.</p>
        {NAV_LINKS_HTML}<p>More:</p>{NAV_LINKS_HTML}<form><p>{LONG_PARAGRAPH}</form><section id=comments><article><p>{LONG_PARAGRAPH}</article></section>
        </article><div role=dialog>{LONG_PARAGRAPH}</div><footer>{LONG_PARAGRAPH}"""
    assert BlockRules().main_text(page).split("\n") == [
        "Flood",
        "Yes.",
        KEYWORDS,
        "See the map.",
    ]


def test_keeps_page_wrapped_in_form_but_drops_standalone_cookie_notice():
    assert (
        BlockRules().main_text(
            f"<form>{NAV_LINKS_HTML}<h1>Flood</h1><p>{LONG_PARAGRAPH}<footer>{LONG_PARAGRAPH}</form>"
        )
        == f"Flood\n{LONG_PARAGRAPH}"
    )
    assert (
        BlockRules().main_text(
            f"<header><h1>Site</h1></header><div class=cookie-notice>{LONG_PARAGRAPH}</div>"
        )
        == ""
    )


def test_drops_secondary_articles_and_unmarked_comments():
    page = f"<main><article><h1>Flood</h1><p>Yes.<article><p>{LONG_PARAGRAPH}</article></article><article><p>{LONG_PARAGRAPH}</main>"
    assert BlockRules().main_text(page) == "Flood\nYes."
    assert (
        BlockRules().main_text(
            f"<h3>Comments</h3>{NAV_LINKS_HTML}<p>{LONG_PARAGRAPH}<h3>2 Comments</h3><p>{LONG_PARAGRAPH}"
        )
        == LONG_PARAGRAPH
    )


def test_teaser_in_article_element_does_not_suppress_main_text():
    assert (
        BlockRules().main_text(
            f"<div><p>{LONG_PARAGRAPH}</div>{NAV_LINKS_HTML}<article>Read on</article>"
        )
        == LONG_PARAGRAPH
    )


@pytest.mark.parametrize(
    "sentence",
    [
        "Река поднялась ночью, и к утру вода стояла у дверей домов в нижней части города. ",
        "Rzeka wezbrała w nocy, a rano woda stała już pod drzwiami domów w dolnej części miasta. ",
        "河水在夜里上涨，到了早上，水已经漫到城里低处人家的门口。",
    ],
)
def test_non_english_blocks_are_classified_by_length_and_link_density(sentence):
    page = f"{NAV_LINKS_HTML}<div>Log in</div><div>{sentence * 3}</div><div>{sentence * 4}</div>{NAV_LINKS_HTML}<div>{MEDIUM_PARAGRAPH}</div>"
    assert BlockRules().main_text(page).split("\n") == [
        (sentence * n).strip() for n in (3, 4)
    ]


@pytest.mark.parametrize(
    "page",
    [
        f'<article class="post comments-open"><h2>Flood</h2><p>{LONG_PARAGRAPH}<p>Yes.</article>',
        f'<h1>Flood</h1><div class="content-sidebar-wrap"><p>{LONG_PARAGRAPH}<p>Yes.</div>',
        f'<h1>Flood</h1><div class="content-sidebar-wrap"><p>{MEDIUM_PARAGRAPH}</div>',
        f'<article><p>{LONG_PARAGRAPH}<section id="related-work"><h2>Related work</h2><p>{MEDIUM_PARAGRAPH}</section></article>',
        f'<article><h1>Flood</h1><section id="social-history"><p>{LONG_PARAGRAPH}<p>Yes.</section><p>{LONG_PARAGRAPH}</article>',
        f"<article><h1>Flood</h1><p>{LONG_PARAGRAPH}<h2>Responses</h2><ul><li>{MEDIUM_PARAGRAPH}</ul><h2>Aftermath</h2><p>{LONG_PARAGRAPH}</article>",
        f"<div><h1>Flood</h1><p>{LONG_PARAGRAPH}<h2>Comments</h2><p>{LONG_PARAGRAPH}</div>",
        f'<article><p>{LONG_PARAGRAPH}<pre><code>x = 1 <span class="hljs-comment"># one</span></code></pre></article>',
    ],
)
def test_keeps_content_with_boilerplate_like_attributes_or_headings(page):
    assert (
        BlockRules().main_text(NAV_LINKS_HTML + page + NAV_LINKS_HTML).split()
        == re.sub("<[^>]*>", " ", page).split()
    )


def test_comment_section_ends_with_its_parent_element():
    page = f"<article><h1>Flood</h1><p>{LONG_PARAGRAPH}<div><h3>Comments</h3><div>{LONG_PARAGRAPH}</div><p>{LONG_PARAGRAPH}</div><p>{MEDIUM_PARAGRAPH}"
    assert BlockRules().main_text(page).split("\n") == [
        "Flood",
        LONG_PARAGRAPH,
        MEDIUM_PARAGRAPH,
    ]


def test_drops_scripts_and_non_prose_elements_with_boilerplate_hints():
    page = f"<article><p>{LONG_PARAGRAPH}<div class=share-this-story>Tell a friend</div><script src=/js/>var a=1;</script>"
    assert BlockRules().main_text(page) == LONG_PARAGRAPH


@pytest.mark.parametrize(
    "without_rule",
    [
        {"short_length": 0, "long_length": 0},
        {"low_stop_density": 0, "high_stop_density": 0},
        {"max_link_density": 1},
    ],
)
def test_disabling_any_rule_changes_extracted_text(without_rule):
    page = f"<div>To the top</div><hr><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}<div>{f'{KEYWORDS} ' * 3}</div><div><a href=x>{LONG_PARAGRAPH}</a></div>"
    assert (
        BlockRules().main_text(page)
        == f"{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}"
        != BlockRules(**without_rule).main_text(page)
    )


def test_sample_pages_yield_same_text_without_semantic_markup(medium, local):
    def strip_semantic_markup(page):
        return re.sub(
            r"<(/?)(?:article|nav|footer|header|aside|main|div)\b[^>]*>",
            r"<\1div>",
            page,
        )

    pages = local(medium, "pages").html
    extract = BlockRules().main_text
    assert sum(
        extract(strip_semantic_markup(page)) == extract(page) for page in pages
    ) >= 0.98 * len(pages)


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<a ", '<a b="', "<!--", "</x>", "<b><p>", "&#1", "<script>", "<a b= "],
)
def test_malformed_markup_does_not_take_quadratic_time(unit):
    start_time = time.process_time()
    BlockRules().main_text(unit * 30_000 + "&#" + "9" * 9000)
    assert time.process_time() - start_time < 5
