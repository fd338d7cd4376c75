"""Synthetic websites in several markup styles, with the expected main text of each page."""

import random

from tests.llm.corpus import generate_text

STYLES = ("elements", "telling classes", "other classes", "no classes", "table")

_ELEMENTS = {"header": "header", "menu": "nav", "sidebar": "aside", "footer": "footer"}


def generate_site(style, num_pages, seed=0):
    """Return (HTML, main text) for each page, with rotating ads and some duplicate articles."""
    rng = random.Random(seed)

    def make_text(name, num_words):
        return generate_text(f"{style} {seed} {name}", num_words)

    def render_section(role, inner_html):
        if style == "elements" and (
            tag := (_ELEMENTS | {"content": "article"}).get(role)
        ):
            return f"<{tag}>{inner_html}</{tag}>"
        if style == "table" and role in ("menu", "content", "sidebar"):
            return f"<td>{inner_html}</td>"
        css_class = {
            "other classes": make_text(role, 1),
            "no classes": "",
            "table": "",
        }.get(style, role)
        return f'<div class="{css_class}">{inner_html}</div>'

    def render_links(name):
        return "".join(
            f"<li><a href=#>{make_text(f'{name} {i}', 3)}</a>" for i in range(5)
        )

    def generate_page(page_id):
        article_id = page_id - (page_id % 10 == 9)
        lengths = random.Random(article_id).choices(range(8, 90), k=1 + article_id % 6)
        title, *paragraphs = (
            make_text(f"{article_id} {i}", size) for i, size in enumerate([5, *lengths])
        )
        comments = (
            render_section("comment", make_text(f"said {page_id} {i}", 30))
            for i in range(rng.randrange(5))
        )
        columns = [
            render_section("menu", render_links("menu")),
            render_section("content", f"<h1>{title}</h1><p>{'<p>'.join(paragraphs)}"),
            render_section(
                "sidebar",
                f"<p>{make_text('about', 40)}</p><ul>{render_links(page_id)}</ul>",
            ),
        ]
        sections = [
            render_section("header", make_text("motto", 4)),
            render_section("notice", make_text("cookies", 25)),
            render_section("ad", make_text(f"advert {rng.randrange(5)}", 12)),
            (
                f"<table><tr>{''.join(columns)}</table>"
                if style == "table"
                else "".join(columns)
            ),
            render_section("comments", f"<h3>Comments</h3>{''.join(comments)}"),
            render_section("footer", f"{make_text('legal', 20)} {page_id}"),
        ]
        return "\n".join(sections), " ".join([title, *paragraphs])

    return list(map(generate_page, range(num_pages)))
