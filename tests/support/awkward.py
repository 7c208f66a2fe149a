"""Generate small input tables that consist mostly of edge cases.

All data is synthetic, including the malformed pages and feeds. Values are sampled from short lists
so that ties, duplicates, nulls and boundary values are common. The data is also skewed: a single
product, URL, repository and account each hold a large share of the rows.
"""

import json
import random
import re
from datetime import date, timedelta, timezone

from tests.support.by_hand import CATALOGUE_ID, NOTES_ID, LIBRARY_SECTION_IDS
from tests.support.tables import at

FEED_URL = "https://api.code.example/repos/{repo_owner}/{repo_name}/releases"
LIBRARIES = [
    "alpha",
    "Alpha",
    "al_pha",
    "al-.pha",
    "beta",
    "Éa",
    "éa",
    "Ａ",
    "😀",
    'q"t,',
    "",
]
VERSIONS = [*"1.9 1.10 1.10.0 v1.10 01.2 2 2rc1 0 1.0+gpu dev".split(), "9" * 24, ""]
RUNTIMES = "9.3lts 9.3lts-ml 9.3ml 9.3 10.0 10.0-ml 10.1 100.123 09.3 next".split()
TAGS = [*"v1.9 1.9 v1.10 1.10.0 v2 2.0.1 v2rc1 3.1 0.1 vv1.10 <a&b>".split(), ""]
FUNCTIONS = [*"abs Abs ab a + zip zap zipp é😀 e😀 concat".split(), "abs ", '"x"']
NOTES = [
    "Fixed <code>abs()</code> in a <b>checkpoint</b>",
    "Less memory,  MEMORY and\nmemory_use",
    "Less memory, MEMORY and&nbsp;memory_use",
    "<code> zip </code> is deprecated &amp; a &lt; b",
    "a <!-- hidden --> b <code>zap()()</code>",
    "",
]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._responses, self._files = [], {}

    def tables(self) -> dict[str, list[dict]]:
        products = [
            self._product(product_id) for product_id in (*range(1, 9), *range(20, 40))
        ]
        products[1]["notes_scope"] = None
        products[2]["functions_url"] += "#list"
        products += [
            {**products[0], "product_id": 9},
            {"product_id": 10, "title": "No site"},
        ]
        self._files[99, "9.3.html"] = self._runtime_page()
        self._redirects()
        repos = [
            {
                "repo_id": repo_id,
                "repo_owner": owner,
                "repo_name": name,
                "library": library,
            }
            for repo_id, (owner, name, library) in enumerate(
                [
                    ("o", "a", "alpha"),
                    ("O", "a", "alpha"),
                    ("o", "<b%s>", "beta"),
                    ("o", "a", None),
                ]
                + [("p", f"r{i}", self._pick(LIBRARIES)) for i in range(8)]
            )
        ]
        return {
            "products": products,
            "page_responses": self._as_log("response_id", self._responses),
            "archive_files": [
                {
                    "product_id": key[0],
                    "file_name": key[1],
                    "modified_at": at(),
                    "content": content,
                }
                for key, content in self._files.items()
            ],
            "runtime_manifests": self._as_log("manifest_id", self._manifests()),
            "repos": repos[:-2] + repos[-1:],
            "release_feeds": self._as_log(
                "feed_id", [self._feed(repos[:-1]) for _ in range(90)]
            ),
            "usage_reports": self._as_log(
                "report_id", [self._report() for _ in range(120)]
            ),
            "note_labels": [
                {"label_id": label_id, "note": note, "category": category}
                for label_id, (note, category) in enumerate(
                    [
                        ("Fixed a crash", "fix"),
                        (" FIXED A CRASH", "feature"),
                        ("New table", "feature"),
                    ]
                    + [
                        ("Fixed it", None),
                        ("?!", "fix"),
                        ("\xa0", "security"),
                        (None, "fix"),
                    ]
                )
            ],
            "pages": [
                {"page_id": page_id, "url": url, "html": html}
                for page_id, (url, html) in enumerate(
                    (url, html)
                    for url in [
                        "https://a.example/x/y?q#f",
                        "http://b.example",
                        "ftp://c/",
                        "x",
                        None,
                    ]
                    for html in [
                        None,
                        "",
                        *(self._page("").decode(errors="replace") for _ in "abc"),
                    ]
                )
            ],
        }

    def _some(self, factory, max_count):
        return [factory() for _ in range(self._random.randint(0, max_count))]

    def _rarely(self, one_in=8):
        return self._random.randrange(one_in) == 0

    def _time(self):
        return at(
            days=self._pick([0, 1, 2, 40]),
            minutes=self._pick([0, 0, 1, 29, 30, 59, 60, 1439]),
        )

    def _as_log(self, id_column, rows):
        ids = self._random.sample(range(-5, 3 * len(rows)), len(rows))
        rows = [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]
        rows += self._random.sample(rows, len(rows) // 5)
        return self._random.sample(rows, len(rows))

    def _link(self, hrefs, text="link"):
        href = self._pick(
            [*hrefs, *hrefs, "", None, "http://[broken", "#top", "/hop/3", "/loop/0"]
        )
        return (
            f"<a>{text}</a>" if href is None else f'<A class=x HREF="{href}">{text}</A>'
        )

    def _page(self, body: str) -> bytes:
        hrefs = [
            "../runtime/",
            "../notes/r1",
            "/2/sql/all",
            "?a=1&amp;b",
            "mailto:a@b",
            "//X.example/é",
        ]
        menu = "".join(
            self._some(lambda: f"<li>{self._link(hrefs, ' go <i>on</i>')}</li>", 3)
        )
        decoy = f'<div id="{NOTES_ID}"><table><a href="hidden"></div>'
        noise = self._pick(
            ["", f"<!-- {decoy} -->", f"<script>'{decoy}'</script>", "</p><br>"]
        )
        page = f"<!DOCTYPE html><body>{noise}<nav><ul>{menu}</ul></nav>{body}</body>"
        if self._rarely(3):
            page = re.sub(
                "</(td|li|p|tr|ul)>",
                lambda match: "" if self._rarely(12) else match[0],
                page,
            )
        if self._rarely():
            page = page[
                : self._pick(
                    [match.end() for match in re.finditer("<[a-zA-Z]|>", page)]
                )
            ]
        content = page.encode()
        return content.replace("é".encode(), b"\xe9") if self._rarely() else content

    def _runtime_page(self) -> bytes:
        def make_row():
            cells = [
                self._pick(values) for _ in range(4) for values in (LIBRARIES, VERSIONS)
            ]
            width = self._pick([6] * 8 + [0, 1, 3, 5, 8])
            return (
                "<tr>"
                + "".join(f"<td>&nbsp;{cell} </td>" for cell in cells[:width])
                + "</tr>"
            )

        def make_section():
            section_id = self._pick(LIBRARY_SECTION_IDS)
            level = self._pick(["h3", "h3", "h4", "h4", "h2"])
            rows = "".join(self._some(make_row, 3))
            table = f"<table><tr></tr><tr><th>Library</th></tr>{rows}</table>"
            heading = f"<{level} id='{section_id}'>x</{level}>"
            return (
                f"<div id={section_id}>{heading}{'' if self._rarely() else table}</div>"
            )

        return self._page(make_section() + "".join(self._some(make_section, 3)))

    def _serve(self, product_id, url, make_page, max_responses=2):
        content = make_page()
        for _ in range(self._random.randint(1, max_responses)):
            content = make_page() if self._rarely(2) else content
            status = self._pick([None, 404, 429, 304]) if self._rarely() else 200
            self._responses.append(
                {
                    "product_id": product_id,
                    "url": url,
                    "fetched_at": self._time(),
                    "status": status,
                    "content": self._pick([None, b""]) if self._rarely(20) else content,
                    "fetch_error": None if status else "timed out",
                }
            )

    def _product(self, product_id):
        site = f"https://{self._pick(['docs', 'Docs', 'learn'])}.example/{product_id}"
        runtimes = [*RUNTIMES, "../old/9.3", "10.0.html", "./", "_10.1"]
        releases = [f"r{i}" for i in range(5)]

        def make_runtime_index():
            def make_row():
                return f"<tr><td>v</td><td>{self._link(runtimes)}{self._link(runtimes)}</td></tr>"

            return self._page(
                f"<table>{make_row()}<tr><td>short</td></tr>{''.join(self._some(make_row, 6))}</table>"
            )

        def make_notes_index():
            def make_item():
                link = self._link(
                    releases, self._pick(["R <b>1</b>", "R1", "R&lt;2", "R3", "R4", ""])
                )
                list_item = f"<li>{link}</li>"
                return f"<li><ul>{list_item}</ul></li>" if self._rarely() else list_item

            return self._page(
                f"<div id=list><ul>{''.join(self._some(make_item, 12))}</ul></div>"
            )

        def make_notes_page():
            items = self._some(
                lambda: f"<li><p>{self._pick(NOTES)}</p><p>more</p></li><li>bare</li>",
                4,
            )
            return self._page(f"<div id={NOTES_ID}><ul>{''.join(items)}</ul></div>")

        def make_catalogue():
            def make_item():
                text = self._pick([*FUNCTIONS, "", "no\xa0break"]) + self._pick(
                    [" function", ""]
                )
                return f"<li>{self._link(['fn/a.html'], text)}</li>"

            return self._page(
                f"<p id={CATALOGUE_ID}><ul>{''.join(self._some(make_item, 9))}</ul></p>"
            )

        self._serve(product_id, f"{site}/runtime/", make_runtime_index, 3)
        self._serve(product_id, f"{site}/notes/index.html", make_notes_index, 3)
        self._serve(
            product_id, f"{site}/sql/all", make_catalogue, 120 if product_id == 1 else 5
        )
        self._serve(product_id, f"{site}/old/9.3", self._runtime_page)
        for name in self._random.sample(RUNTIMES, 6):
            self._serve(product_id, f"{site}/runtime/{name}", self._runtime_page)
        for name in self._random.sample([*RUNTIMES, "", "_10.1", "10.0.html"], 5):
            self._files[product_id, f"{name}.html"] = (
                b"" if self._rarely() else self._runtime_page()
            )
        for name in releases[1:]:
            self._serve(product_id, f"{site}/notes/{name}", make_notes_page)
        return {
            "product_id": product_id,
            "title": f"R&D <{product_id}> 100%s",
            "runtime_index_url": f"{site}/runtime/",
            "notes_index_url": f"{site}/notes/index.html",
            "notes_scope": "list",
            "functions_url": f"{site}/sql/all",
        }

    def _redirects(self):
        site = "https://docs.example"
        redirects = {f"hop/{i}": f"{i + 1}#part" for i in range(33)}
        redirects |= {f"loop/{i}": f"/loop/{(i + 1) % 7}" for i in range(7)}
        redirects |= {
            "self": "#top",
            "lost": "../nowhere",
            "blank": "",
            "bad": "//[",
            "none": None,
        }
        for path, target in redirects.items():
            status = self._pick([301, 302, 303, 307, 308])
            self._responses.append(
                {"product_id": 1, "url": f"{site}/{path}", "fetched_at": self._time()}
                | {"status": status, "redirect_to": target}
            )
        self._responses.append(
            {
                "product_id": 1,
                "url": f"{site}/hop/33",
                "fetched_at": at(),
                "status": 200,
            }
            | {"redirect_to": "/ignored", "content": self._runtime_page()}
        )

    def _manifests(self):
        def make_entry():
            values = {
                "library": self._pick([*LIBRARIES, None]),
                "version": self._pick([*VERSIONS, None]),
            }
            return None if self._rarely(20) else values

        def make_section():
            libraries = None if self._rarely() else self._some(make_entry, 7)
            values = {
                "section": self._pick([*LIBRARY_SECTION_IDS, None, ""]),
                "libraries": libraries,
            }
            return None if self._rarely(20) else values

        def make_manifest(product_id, runtime, sections):
            return {
                "product_id": product_id,
                "runtime": runtime,
                "sections": sections,
            } | {"captured_at": self._time()}

        def to_sections(**versions):
            libraries = [
                {"library": name, "version": version}
                for name, version in versions.items()
            ]
            return [{"section": LIBRARY_SECTION_IDS[0], "libraries": libraries}]

        manifests = [
            make_manifest(
                self._pick([1, 1, 2, 3]),
                self._pick(RUNTIMES),
                self._some(make_section, 4) or None,
            )
            for _ in range(110)
        ]
        # A track with more variants than fit in a 64-bit word, mostly exact or near duplicates.
        shared_libs = {f"lib{i}": "1" for i in range(8)}
        for i in range(140):
            variant_libs = {
                "alpha": self._pick(VERSIONS[:-1]),
                "beta": self._pick(["1.9", "2", "dev"]),
            }
            manifests.append(
                make_manifest(
                    4, f"{i // 10}.{i % 10}", to_sections(**shared_libs, **variant_libs)
                )
            )
        # A sliding window of libraries, forming a chain where only adjacent runtimes are similar.
        for i in range(12):
            window = {f"link{i + offset}": "1" for offset in range(9)}
            manifests.append(make_manifest(5 + i % 2, f"{i}.0", to_sections(**window)))
        return manifests

    def _feed(self, repos):
        def make_release():
            utc_time = at(
                days=self._pick([-180, -90, -4, -2, 0, 1, 30]),
                hours=self._pick([0, 0, 0, 23]),
            )
            local_time = utc_time.astimezone(
                timezone(timedelta(minutes=self._pick([-480, 330])))
            )
            timestamps = [utc_time.strftime("%Y-%m-%dT%H:%M:%SZ")] * 6 + [
                local_time.isoformat()
            ] * 3
            timestamps += [
                utc_time.strftime("%Y-%m-%dT%H:%M:%S.5Z"),
                "2024-02-30T00:00:00Z",
                "2024-01-01",
                None,
            ]
            changelogs = [
                "## New\r\n- a <b> & security (#12)\r\n  *  two (#1234567890)",
                "- one\n\xa0#no\rSECURITY\n-\n- one",
            ]
            changelogs += [
                "intro\n\xa0- x (#007) \n###### Six\n####### Seven\n* y (#1) z",
                "",
                None,
            ]
            values = {
                "tag_name": self._pick([*TAGS, None]),
                "published_at": self._pick(timestamps),
                "body": self._pick(changelogs),
                "assets": [{"tag_name": "nested"}],
            }
            return {key: value for key, value in values.items() if not self._rarely(25)}

        repo = self._pick([repos[0]] * 5 + repos)
        body = json.dumps(
            self._some(make_release, self._pick([2, 8])), indent=self._pick([None, 1])
        )
        invalid_bodies = [
            None,
            "",
            "null",
            '{"message": "x"}',
            "<html>",
            body[:-1],
            body + " []",
            body + ",",
        ]
        return {
            "repo_id": repo["repo_id"],
            "url": FEED_URL.format(**repo),
            "fetched_at": self._time(),
            "status": self._pick([None, 404]) if self._rarely() else 200,
            "body": self._pick(invalid_bodies) if self._rarely(6) else f" {body}\n",
        }

    def _report(self):
        def make_line():
            runs = self._pick(
                ["1", "1,000", "0", "7", ",2,", "9" * 12] * 3
                + ["9" * 13, "-1", " 1", "٣", ""]
            )
            credits = self._pick(
                ["0", "0", "1.5", "2,000.000001"] * 4
                + ["1.", "1.1234567", "1e3", "1\r"]
            )
            fields = [self._pick([*FUNCTIONS, "", " "]), runs, credits, "extra"]
            width = self._pick([3] * 8 + [1, 2, 4])
            return (
                self._pick(["", " \t\xa0"])
                if self._rarely()
                else "\t".join(fields[:width])
            )

        text = self._pick(["\n", "\r\n"]).join(["abs\t1\t1", *self._some(make_line, 5)])
        return {
            "account_id": self._pick([1] * 8 + list(range(2, 20))),
            "product_id": self._pick([1] * 5 + list(range(2, 12)) + [None]),
            "usage_month": self._pick(
                [date(2023, 12, 1), date(2024, 1, 15), date(2024, 3, 1), None]
            ),
            "received_at": self._time(),
            "report_text": self._pick([None, ""]) if self._rarely(15) else text,
        }
