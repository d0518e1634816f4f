"""Furniture of large and numbered sites, on made-up pages."""

from __future__ import annotations

from studyframe.llm import site_tree


def test_notices_of_small_sections_and_numbered_pages_go(spark):
    # The notice has no telling name; a section of 9 of 120 pages has it, and all pages of the numbered site.
    notice = "<div class=col-4><p>Open from nine to five.</div>"
    pages = [(f"http://large.example/{i}", f"<body>{notice if i < 9 else ''}<div class=x><p>Text {i}</div>") for i in range(120)]
    pages += [(f"http://numbered.example/{i}", f"<body class='postid-{i}'>{notice}<div class=col-8><p>Text {i}</div>") for i in range(20)]
    got = site_tree.extract_text(spark.createDataFrame(pages, "url string, html string")).collect()
    assert len(got) == 140 and all(r.text == "Text " + r.url.split("/")[-1] for r in got)


def test_the_tree_alone_finds_menus_adverts_and_footers(spark):
    # Menus, adverts and footers are new on each page and have no telling tag or name; only the middle's layout varies.
    def page(i):
        return (f"<body><div class=a><ul>{'<li>Go %d' % i * (4 + i % 2)}</ul></div><div class=b>Buy {i}</div>"
                f"<div class=c><div class=d><h1>Title {i}</h1></div><div class=e>{f'<p>Text {i}</p>' * (1 + i % 15)}</div></div><div class=f>End {i}</div>")
    pages = [(f"http://new.example/{i}", page(i)) for i in range(60)]
    got = site_tree.extract_text(spark.createDataFrame(pages, "url string, html string"), hints=False).collect()
    for r in got:
        i = int(r.url.split("/")[-1])
        assert r.text == "\n\n".join([f"Title {i}"] + [f"Text {i}"] * (1 + i % 15))


def test_the_tree_alone_gives_the_text_that_tags_and_names_tell(spark, data_root):
    pages = spark.read.parquet(str(data_root / "sf0.1" / "pages.parquet"))
    told = {r.page_id: "\n\n".join(text for text, _ in site_tree.shown_text(r.html or "")[1]) for r in pages.collect()}
    alone = {r.page_id: r.text for r in site_tree.extract_text(pages, hints=False).collect()}
    assert alone == told
