"""Pages with misleading names or without a marked article, hostile markup, and very long white space."""

from __future__ import annotations

import os
import random
import re
import time

import pytest

from marquee.llm import page_text, token_counts

#: Made-up paragraphs of 40 words.
PARAGRAPHS = [" ".join(f"word{n}x{i}" for i in range(40)) for n in range(4)]
AROUND = '<nav><a href="/">Home</a><a>News</a></nav>{}<div class="comments"><p>' + "nice " * 500 + "</p></div><footer>us</footer>"


def text_of(html: str) -> str:
    return page_text.main_text(html, page_text.labelled_tree())


@pytest.mark.parametrize("wrapper", ["elementor-widget", "story-body social-story", "rich-text-form", "search-content", "ad-free-page"])
@pytest.mark.parametrize("outer", ["{}", "<main>{}</main>", "<article>{}</article>"])
def test_a_wrapper_with_most_of_the_words_is_not_around_the_article(wrapper, outer):
    inner = f'<div class="{wrapper}">{"".join(f"<p>{p}</p>" for p in PARAGRAPHS)}</div>'
    assert text_of(AROUND.format(outer.format(inner))) == "\n".join(PARAGRAPHS)


def test_an_advert_longer_than_the_article_beside_it_goes():
    assert text_of(f'<div class="ad">{PARAGRAPHS[0]}</div><article><p>It rained.</p></article>') == "It rained."


@pytest.mark.parametrize("blocks", [[PARAGRAPHS[0], "It rained.", PARAGRAPHS[1], "Then it stopped.", PARAGRAPHS[2]],
                                    ["Roses are red", "Violets are blue", "Sugar is sweet", "And so are you"]])
def test_short_paragraphs_of_an_unmarked_page_stay(blocks):
    links = "<ul>" + "<li><a>More of this</a></li>" * 5 + "</ul>"
    assert text_of(f"{links}<div>{''.join(f'<p>{b}</p>' for b in blocks)}</div>{links}") == "\n".join(blocks)


@pytest.mark.parametrize("unit", ["<a ", "<!--", "<form>", '<a b="', "<a b='>", "<div class=ad><p>", "<script>", "</p>", "&amp", "<", "<li>x"])
def test_a_megabyte_of_broken_markup_is_read_in_linear_time(unit):
    began = time.process_time()
    text_of(unit * (1_000_000 // len(unit)))
    assert time.process_time() - began < 6


def test_tags_quotes_and_raw_text_are_told_apart():
    page = ('<article><p title="a > b">One</p><!-- <p>no</p> --><p data-class=ad>1 < 2 &amp; 3</p><script>"<p>no</p>"</script>'
            "<p class='x'>Two<br/>three<P>Four</article>")
    assert text_of(page) == "One\n1 < 2 & 3\nTwo three\nFour"


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY), "rb") as file:
        return file.read()


def test_long_white_space_changes_no_token(ranks, monkeypatch):
    """With runs of two and more encoded by themselves, random texts keep the tokens of the whole."""
    monkeypatch.setattr(token_counts, "LONG_SPACE", re.compile(token_counts.LONG_SPACE.pattern.replace("{1000,}", "{2,}")))
    encoder, choose = token_counts._encoder(ranks)[0], random.Random(3)
    for _ in range(2000):
        text = "".join(choose.choice([" ", "  ", "\n", "\t", "\xa0", "　", "a", "it's", "1", "!", "é", "\x1c"]) for _ in range(12))
        assert token_counts.encode(encoder, text) == encoder.encode_ordinary(text)


@pytest.mark.parametrize("space", [" ", "\n"])
def test_ten_million_white_space_characters(ranks, space):
    fields = [b"one" + space.encode() * 10_000_000 + b"two"]
    tokens = token_counts.section_tokens(fields, ranks, "first")[-1]
    assert tokens.sum() > 1_000_000


def test_the_count_of_each_section_equals_a_plain_count(ranks):
    encoder, choose = token_counts._encoder(ranks)[0], random.Random(5)
    for rule in token_counts.RULES:
        for _ in range(100):
            fields = ["".join(choose.choice([" ", "\n", "word", "é", "12", "\n\n"]) for _ in range(15)) for _ in range(2)]
            spans, at = [], 0                       # bytes of each token of the joined fields
            for token in encoder.encode_ordinary("\n".join(fields)):
                size = len(encoder.decode_single_token_bytes(token))
                spans.append((at, at + size - 1))
                at += size
            want, start = [], 0
            for number, field in enumerate(fields):
                for section, line in enumerate(field.split("\n")):
                    end = start + len(line.encode())     # the line break belongs to the line
                    want.append((number, section, sum(start <= span[rule == "last"] <= end for span in spans)))
                    start = end + 1
            found = token_counts.section_tokens([f.encode() for f in fields], ranks, rule)
            assert list(zip(*(column.tolist() for column in (found[0], found[1], found[4])))) == want
