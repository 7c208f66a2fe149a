"""Pure-Python reference implementations of the HTML parsing jobs, processing one page at a time.

Each public method of :class:`ReferenceJobs` is named after a job and yields its expected rows as
tuples, in the job's column order. This module is independent of the library under test.
"""

import hashlib
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal
from functools import cache, cached_property
from itertools import pairwise
from types import SimpleNamespace
from urllib.parse import urldefrag, urljoin

import pyarrow.parquet as pq

from tests.support import tree

LIBRARY_SECTION_IDS = [
    "installed-python-libraries",
    "python-libraries-on-cpu-clusters",
    "python-libraries-on-gpu-clusters",
]
NOTES_ID = "new-features-and-improvements-in-this-release"
CATALOGUE_ID = "alphabetical-list-of-built-in-functions"

parse = cache(tree.parse)


def resolve_url(base_url, href):
    try:
        return urldefrag(urljoin(base_url, href)).url
    except ValueError:
        return None


def url_to_file_name(url):
    return url.rsplit("/", 1)[-1] + ".html"


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def iter_library_version_pairs(rows):
    for cells in rows:
        padded = cells + [None] * 6
        for offset in (0, 2, 4):
            if offset == 0 or padded[offset]:
                yield padded[offset], padded[offset + 1]


def has_complete_rows(rows):
    return all(len(row) > 5 or (len(row) == 5 and not row[4]) for row in rows)


def iter_library_entries(content):
    for section in LIBRARY_SECTION_IDS:
        table = tree.find_table_after_heading(parse(content), section)
        for library, version in iter_library_version_pairs(
            tree.extract_cell_texts(table)[1:] if table else []
        ):
            yield section, library, version


def build_inventory(files):
    for (product_id, file_name), content in sorted(files.items()):
        runtime = file_name.replace(".html", "")
        match = re.search(r"[0-9]{1,2}\.[0-9]{1,2}(lts)?(-ml)?", runtime)
        base = match[0] if match else ""
        for pos, (section, library, version) in enumerate(
            iter_library_entries(content)
        ):
            variant = base + ("-gpu" if "gpu" in section else "")
            yield product_id, file_name, pos, runtime, section, library, version, base, variant


def build_version_matrix(files):
    """Map (product, library, variant) to its first (version, file name), or None if unversioned."""
    cells = {}
    for (
        product_id,
        file_name,
        _,
        _,
        _,
        library,
        version,
        base,
        variant,
    ) in build_inventory(files):
        if base and cells.get((product_id, library, variant)) is None:
            cells[product_id, library, variant] = (
                None if version is None else (version, file_name)
            )
    return cells


def extract_catalogue_links(content):
    return tree.extract_list_links(parse(content).first(id=CATALOGUE_ID))


def extract_function_names(content):
    return {link.text.split(" ")[0] for link in extract_catalogue_links(content)}


class ReferenceJobs:
    def __init__(self, data_dir):
        self._data_dir = data_dir
        self._products = self._table("products")
        self._responses = self._log("page_responses", "fetched_at", "response_id")
        self._reports = self._log("usage_reports", "received_at", "report_id")
        self._latest = {response.url: response for response in self._responses}
        self._live = {
            url: page for url, page in self._latest.items() if page.status == 200
        }
        self._copies = group_rows(
            (r for r in self._responses if r.status == 200), lambda r: r.url
        )
        self._files = {
            (f.product_id, f.file_name): f.content for f in self._table("archive_files")
        }

    def _table(self, name):
        rows = pq.read_table(f"{self._data_dir}/{name}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    def _log(self, name, time_col, id_col):
        deduplicated = {getattr(row, id_col): row for row in self._table(name)}
        return sorted(
            deduplicated.values(),
            key=lambda row: (getattr(row, time_col), getattr(row, id_col)),
        )

    def _follow(self, url):
        url = urldefrag(url).url
        for redirect_count in range(31):
            response = self._latest.get(url)
            if response is None:
                return url, redirect_count, None, "unrecorded"
            is_redirect = (
                response.status in (301, 302, 303, 307, 308) and response.redirect_to
            )
            target = is_redirect and resolve_url(url, response.redirect_to)
            if not target:
                outcome = {None: "no_answer", 200: "ok"}.get(
                    response.status, "http_error"
                )
                return url, redirect_count, response.status, outcome
            if redirect_count < 30:
                url = target
        return url, 30, response.status, "too_many_redirects"

    def _get(self, url):
        final_url, _, _, outcome = self._follow(url or "")
        return self._latest[final_url] if outcome == "ok" else None

    def _targets(self, page):
        hrefs = [
            anchor.href
            for anchor in parse(page.content).all("a")
            if anchor.href is not None
        ]
        return [target for href in hrefs if (target := resolve_url(page.url, href))]

    @cached_property
    def links(self):
        """Map each live page's URL to the other live pages it links to, following redirects."""
        return {
            url: {
                dest.url
                for target in self._targets(page)
                if (dest := self._get(target))
            }
            - {url}
            for url, page in self._live.items()
        }

    def page_fetch(self):
        for url in self._latest:
            page = self._get(url)
            body = page and (page.content or b"")
            sizes = (
                (len(body), len(body.decode("utf-8", "replace")))
                if page
                else (None, None)
            )
            yield url, *self._follow(url), *sizes

    def broken_links(self):
        for url, page in self._live.items():
            for target, link_count in Counter(self._targets(page)).items():
                _, _, status, outcome = self._follow(target)
                if target in self._latest and outcome != "ok":
                    yield url, target, link_count, outcome, (
                        status if outcome == "http_error" else None
                    )

    def crawl_frontier(self):
        referrers = defaultdict(set)
        for url, page in self._live.items():
            for target in self._targets(page):
                if (
                    target.startswith(("http://", "https://"))
                    and target not in self._latest
                ):
                    referrers[target].add(url)
        for target, urls in referrers.items():
            yield target, re.split("[/?]", target)[2].lower(), len(urls), min(urls)

    def crawl_depth(self):
        seed_urls = [
            (p.runtime_index_url, p.notes_index_url, p.functions_url)
            for p in self._products
        ]
        frontier = {
            page.url for urls in seed_urls for url in urls if (page := self._get(url))
        }
        visited = dict.fromkeys(frontier, (0, None))
        while frontier:
            previously_visited = set(visited)
            for url in sorted(frontier):
                for target in self.links[url]:
                    visited.setdefault(target, (visited[url][0] + 1, url))
            frontier = set(visited) - previously_visited
        for url in self._live:
            yield url, *visited.get(url, (None, None))

    def menu_links(self):
        for page in self._table("pages"):
            has_valid_url = re.match(
                "(?i)https?://[^/]", page.url or ""
            ) and resolve_url(page.url, "x")
            for pos, link in enumerate(
                tree.extract_list_links(parse(page.html).first("nav"))
            ):
                target = resolve_url(page.url, link.href) if has_valid_url else None
                file_name = target and url_to_file_name(target)
                yield page.page_id, pos, link.text, link.href, target, file_name

    def extraction_health(self):
        for product in self._products:
            entry_urls = {
                "runtimes": product.runtime_index_url,
                "notes": product.notes_index_url,
                "functions": product.functions_url,
            }
            for kind, url in entry_urls.items():
                if url is None:
                    continue
                state, result_count = "fetch_failed", None
                if page := self._get(url):
                    container, result_count = self._entry_results(product, kind, page)
                    state = (
                        "ok"
                        if result_count
                        else "empty" if container else "no_container"
                    )
                successful = [
                    r
                    for r in self._copies[url]
                    if self._entry_results(product, kind, r)[1]
                ]
                last_good_at = successful[-1].fetched_at if successful else None
                yield product.product_id, kind, state, result_count, last_good_at

    def _entry_results(self, product, kind, page):
        root = parse(page.content)
        scope = product.notes_scope
        if kind == "runtimes":
            return root.first("table"), len(tree.extract_second_column_links(root))
        if kind == "notes":
            return root.first("div", id=scope), len(
                tree.extract_release_links(root, scope)
            )
        return root.first(id=CATALOGUE_ID), len(extract_catalogue_links(page.content))

    def runtime_index_links(self):
        for product in self._products:
            index = self._get(product.runtime_index_url)
            links = (
                tree.extract_second_column_links(parse(index.content)) if index else []
            )
            for link_pos, (row_pos, href) in enumerate(links):
                if url := resolve_url(product.runtime_index_url, href):
                    yield product.product_id, link_pos, row_pos, href, url, url_to_file_name(
                        url
                    )

    @cached_property
    def _linked_files(self):
        links_by_file = group_rows(
            self.runtime_index_links(), lambda link: (link[0], link[5])
        )
        return {
            file_key: [link[4] for link in links]
            for file_key, links in links_by_file.items()
        }

    def _refreshed(self):
        for file_key, urls in self._linked_files.items():
            reachable_urls = [url for url in urls if self._get(url)]
            if file_key in self._files:
                yield file_key, urls[0], "kept", self._files[file_key]
            elif reachable_urls:
                yield file_key, reachable_urls[0], "stored", self._get(
                    reachable_urls[0]
                ).content or b""
            else:
                yield file_key, urls[0], "failed", None

    def runtime_archive_refresh(self):
        for file_key, url, outcome, body in self._refreshed():
            if body is None:
                yield *file_key, url, outcome, None, None
            else:
                yield *file_key, url, outcome, len(body), hashlib.sha256(
                    body
                ).hexdigest()

    def archive_listing(self):
        products_with_index = {
            p.product_id for p in self._products if self._get(p.runtime_index_url)
        }
        for file in self._table("archive_files"):
            file_key = file.product_id, file.file_name
            is_linked = (
                file_key in self._linked_files
                if file.product_id in products_with_index
                else None
            )
            runtime = file.file_name.replace(".html", "")
            yield *file_key, runtime, len(file.content), file.modified_at, is_linked

    def archive_drift(self):
        def extract_versions(content):
            entries = reversed(list(iter_library_entries(content)))
            return {
                (section, name): version
                for section, name, version in entries
                if name and version
            }

        for file_key, content in self._files.items():
            pages = [
                page
                for url in self._linked_files.get(file_key, [])
                if (page := self._get(url))
            ]
            old, new = (
                (extract_versions(content), extract_versions(pages[0].content))
                if pages
                else ({}, {})
            )
            for key in old.keys() | new.keys():
                change_type = (
                    "added"
                    if key not in old
                    else "removed" if key not in new else "changed"
                )
                if old.get(key) != new.get(key):
                    yield *file_key, *key, old.get(key), new.get(key), change_type

    def library_inventory(self):
        return build_inventory(self._files)

    def library_version_matrix(self):
        linked_files = {
            file_key: body
            for file_key, _, _, body in self._refreshed()
            if body is not None
        }
        cells = build_version_matrix(self._files | linked_files)
        for product_id, keys in group_rows(cells, lambda key: key[0]).items():
            variants = sorted({variant for _, _, variant in keys})
            for row_pos, library in enumerate(
                sorted({library for _, library, _ in keys})
            ):
                for column_pos, variant in enumerate(variants):
                    cell = cells.get((product_id, library, variant))
                    yield product_id, library, variant, cell and cell[
                        0
                    ], row_pos, column_pos

    def wide_version_matrix(self):
        versions = {
            key: cell and cell[0]
            for key, cell in build_version_matrix(self._files).items()
        }
        variants = [
            base + track
            for base in ("9.3lts", "10.0")
            for track in ("", "-ml", "-ml-gpu")
        ]
        for row_key, keys in group_rows(versions, lambda key: key[:2]).items():
            other_variants = sorted(
                (key[2], versions[key]) for key in keys if key[2] not in variants
            )
            yield *row_key, *(
                versions.get((*row_key, variant)) for variant in variants
            ), other_variants

    def page_folder_takeover(self):
        linked_files = {
            file_key: body
            for file_key, _, _, body in self._refreshed()
            if body is not None
        }
        files = self._files | linked_files
        entry_counts = Counter(entry[:2] for entry in build_inventory(files))
        cell_counts = Counter(
            (key[0], cell[1])
            for key, cell in build_version_matrix(files).items()
            if cell
        )
        for file_key, body in files.items():
            origin = "inherited" if file_key in self._files else "downloaded"
            yield *file_key, origin, hashlib.sha256(body).hexdigest(), entry_counts[
                file_key
            ], cell_counts[file_key]

    def library_section_survey(self):
        tables_by_section = defaultdict(list)
        for (product_id, _), content in self._files.items():
            root = parse(content)
            for section in {
                node.attributes.get("id") for node in root.all("h3", "h4")
            } - {None, ""}:
                tables_by_section[product_id, section, "heading"].append(
                    tree.find_table_after_heading(root, section)
                )
            for section in {node.attributes.get("id") for node in root.all("div")} - {
                None,
                "",
            }:
                container = root.first("div", id=section)
                tables_by_section[product_id, section, "container"].append(
                    container.first("table")
                )
        for key, tables in tables_by_section.items():
            bodies = [tree.extract_cell_texts(table)[1:] for table in tables if table]
            valid_bodies = [
                rows
                for rows in bodies
                if key[2] == "heading" or has_complete_rows(rows)
            ]
            libraries = [
                library
                for rows in valid_bodies
                for library, _ in iter_library_version_pairs(rows)
            ]
            yield *key, len(tables), len(bodies), len(libraries), len(
                set(libraries) - {""}
            )

    def stream_release_notes(self):
        for url, responses in self._copies.items():
            paragraphs = (
                (r, tree.extract_list_paragraphs(parse(r.content), NOTES_ID))
                for r in responses
            )
            texts = (
                (r, {note.tight_text for note in notes} - {""})
                for r, notes in paragraphs
            )
            snapshots = [(r.fetched_at, notes) for r, notes in texts if notes]
            for note in {note for _, notes in snapshots for note in notes}:
                seen_at = [
                    fetched_at for fetched_at, notes in snapshots if note in notes
                ]
                in_first, in_latest = (note in snapshots[i][1] for i in (0, -1))
                yield url, note, len(seen_at), seen_at[0], seen_at[
                    -1
                ], not in_first, in_latest

    def stream_archive_matrix(self):
        for (product_id, library, variant), cell in build_version_matrix(
            self._files
        ).items():
            if cell:
                yield product_id, variant, library, *cell

    def html_table_cells(self):
        for file_key, content in self._files.items():
            for table_pos, table in enumerate(parse(content).all("table")):
                for row_pos, row in enumerate(tree.extract_table_rows(table)):
                    for cell_pos, cell in enumerate(row):
                        yield *file_key, table_pos, row_pos, cell_pos, cell.tag == "th", cell.text

    def container_table_libraries(self):
        for url, page in self._live.items():
            for section in LIBRARY_SECTION_IDS:
                container = parse(page.content).first("div", id=section)
                table = container and container.first("table")
                rows = tree.extract_cell_texts(table)[1:] if table else []
                if has_complete_rows(rows):
                    for pos, pair in enumerate(iter_library_version_pairs(rows)):
                        yield url, section, pos, *pair

    def _release_links(self, product):
        index = self._get(product.notes_index_url)
        links = (
            tree.extract_release_links(parse(index.content), product.notes_scope)
            if index
            else []
        )
        for link_pos, link in enumerate(links):
            if url := resolve_url(product.notes_index_url, link.href):
                yield link_pos, link.tight_text, link.href, url

    def _note_pages(self, product):
        return {
            label: (url, tree.extract_list_paragraphs(parse(page.content), NOTES_ID))
            for _, label, _, url in self._release_links(product)
            if (page := self._get(url))
        }

    def _notes(self, product):
        for label, (_, notes) in self._note_pages(product).items():
            for note_pos, note in enumerate(notes):
                yield label, note_pos, note

    def release_index_links(self):
        for product in self._products:
            for link in self._release_links(product):
                _, _, status, outcome = self._follow(link[-1])
                yield product.product_id, *link, outcome, status

    def release_notes_table(self):
        for product in self._products:
            for release_pos, (label, (url, notes)) in enumerate(
                self._note_pages(product).items()
            ):
                texts = [(note.text, note.tight_text) for note in notes] or [
                    ("Bug fixes",) * 2
                ]
                for note_pos, text_pair in enumerate(texts):
                    yield product.product_id, release_pos, note_pos, label, url, *text_pair, not notes

    def release_notes_digest(self):
        for product in self._products:
            if self._get(product.notes_index_url):
                pages = self._note_pages(product)
                html = f"<html><body><h1>{product.title} - Release Notes</h1><ul>"
                for label, (_, notes) in pages.items():
                    texts = [note.tight_text for note in notes] or ["Bug fixes"]
                    items = "".join(f"<li><p>{text}</p></li>" for text in texts)
                    html += f"<li><b>{label}</b><ul>{items}</ul></li>"
                failed_count = sum(
                    not self._get(link[-1]) for link in self._release_links(product)
                )
                yield product.product_id, len(
                    pages
                ), failed_count, html + "</ul></body></html>"
            elif product.notes_index_url is not None:
                yield product.product_id, None, None, None

    def release_notes_search(self):
        documents = [
            (
                p.product_id,
                label,
                pos,
                note.text,
                [token.lower() for token in re.findall(r"\w+", note.text)],
            )
            for p in self._products
            for label, pos, note in self._notes(p)
        ]
        mean_length = sum(len(tokens) for *_, tokens in documents) / max(
            len(documents), 1
        )
        scores = Counter()
        for term in ("checkpoint", "deprecated", "memory"):
            matches = [document for document in documents if term in document[-1]]
            idf = math.log(
                1 + (len(documents) - len(matches) + 0.5) / (len(matches) + 0.5)
            )
            for *note, tokens in matches:
                tf = tokens.count(term)
                length_ratio = len(tokens) / mean_length
                scores[tuple(note)] += (
                    idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length_ratio))
                )
        top_notes = sorted(scores, key=lambda note: (-round(scores[note], 9), note))[
            :50
        ]
        for rank, note in enumerate(top_notes, 1):
            yield *note, scores[note], rank

    def repeated_release_notes(self):
        for product in self._products:
            notes_by_text = group_rows(
                self._notes(product), lambda note: " ".join(note[2].text.split())
            )
            for text, notes in notes_by_text.items():
                labels = list(dict.fromkeys(label for label, _, _ in notes))
                if text and len(labels) > 1:
                    yield product.product_id, text, len(labels), labels[-1], labels[0]

    def function_announcements(self):
        for product in self._products:
            mentions = defaultdict(dict)
            for label, _, note in self._notes(product):
                for code in note.all("code"):
                    mentions[code.text.removesuffix("()")][label] = True
            for name in self._catalogues.get(product.product_id, ()):
                labels = list(mentions[name]) or [None]
                yield product.product_id, name, len(mentions[name]), labels[-1], labels[
                    0
                ]

    @cached_property
    def _catalogues(self):
        return {
            product.product_id: extract_function_names(page.content)
            for product in self._products
            if (page := self._get(product.functions_url))
            and parse(page.content).first(id=CATALOGUE_ID)
        }

    @cached_property
    def _snapshots(self):
        return {
            product.product_id: [
                (response, names)
                for response in self._copies[product.functions_url]
                if (names := extract_function_names(response.content))
            ]
            for product in self._products
        }

    def _fields(self, report):
        lines = re.split("\r?\n", report.report_text or "")[1:]
        return [line.split("\t") for line in lines if line.strip()]

    def _names(self, report):
        return {fields[0] for fields in self._fields(report)} - {""}

    def _valid(self, report):
        for name, *metrics in self._fields(report):
            runs, credits = (
                [metric.replace(",", "") for metric in metrics] + ["", ""]
            )[:2]
            if name and re.fullmatch(
                r"[0-9]{1,12} [0-9]{1,12}(\.[0-9]{1,6})?", f"{runs} {credits}"
            ):
                documented = self._catalogues.get(report.product_id)
                yield SimpleNamespace(
                    **vars(report),
                    name=name,
                    runs=int(runs),
                    credits=Decimal(credits),
                    missing=documented is not None and name not in documented,
                )

    @cached_property
    def lines(self):
        """Return the valid lines from all usage reports."""
        return [line for report in self._reports for line in self._valid(report)]

    @cached_property
    def _missing(self):
        """Group usage lines for undocumented functions by product ID, then by function name."""
        by_product = group_rows(
            (line for line in self.lines if line.missing), lambda line: line.product_id
        )
        return {
            key: group_rows(lines, lambda line: line.name)
            for key, lines in by_product.items()
        }

    def function_catalogue(self):
        for product in self._products:
            page = self._get(product.functions_url)
            for pos, link in enumerate(
                extract_catalogue_links(page.content) if page else []
            ):
                doc_url = resolve_url(product.functions_url, link.href)
                yield product.product_id, pos, link.text.split(" ")[
                    0
                ], link.href, doc_url

    def catalogue_changes(self):
        for product_id, snapshots in self._snapshots.items():
            for (_, old), (response, new) in pairwise(snapshots):
                for name in old ^ new:
                    change_type = "added" if name in new else "removed"
                    yield product_id, response.response_id, name, change_type, response.fetched_at

    def _memberships(self, used, documented):
        yield from ((name, "common_functions") for name in used & documented)
        yield from ((name, "unique_to_list1") for name in used - documented)
        yield from ((name, "unique_to_list2") for name in documented - used)

    def function_coverage(self):
        for report in self._reports:
            if report.product_id in self._catalogues:
                documented = self._catalogues[report.product_id]
                for row in self._memberships(self._names(report), documented):
                    yield report.report_id, *row

    def _used_and_documented(self):
        used = {(r.product_id, name) for r in self._reports for name in self._names(r)}
        return used, {
            (key, name) for key, names in self._catalogues.items() for name in names
        }

    def functions_in_use(self):
        used, documented = self._used_and_documented()
        return documented & used

    def unused_functions(self):
        used, documented = self._used_and_documented()
        return documented - used

    def overall_function_coverage(self):
        return self._memberships(
            *({name for _, name in pairs} for pairs in self._used_and_documented())
        )

    def coverage_by_cost(self):
        for key, lines in group_rows(
            self.lines, lambda line: (line.account_id, line.product_id)
        ).items():
            if key[1] in self._catalogues:
                line_groups = lines, [line for line in lines if line.missing]
                function_counts = [
                    len({line.name for line in group}) for group in line_groups
                ]
                runs = [sum(line.runs for line in group) for group in line_groups]
                credits, missing_credits = (
                    sum(line.credits for line in group) for group in line_groups
                )
                coverage_ratio = (
                    float((credits - missing_credits) / credits) if credits else None
                )
                yield *key, *function_counts, *runs, credits, missing_credits, coverage_ratio

    def coverage_as_of(self):
        for report in self._reports:
            snapshots = self._snapshots.get(report.product_id, [])
            prior_snapshots = [
                s for s in snapshots if s[0].fetched_at <= report.received_at
            ]
            if prior_snapshots:
                (response, as_of_names), (_, latest_names) = (
                    prior_snapshots[-1],
                    snapshots[-1],
                )
                used = {line.name for line in self._valid(report)}
                name_sets = (
                    used,
                    used - as_of_names,
                    used - latest_names,
                    (used - as_of_names) & latest_names,
                )
                yield report.report_id, response.response_id, *map(len, name_sets)

    def best_target_product(self):
        reports = group_rows(self._reports, lambda report: report.account_id)
        for account_id, lines in group_rows(
            self.lines, lambda line: line.account_id
        ).items():
            used = {line.name for line in lines}
            candidates = []
            for product_id in {
                r.product_id for r in reports[account_id]
            } & self._catalogues.keys():
                names = self._catalogues[product_id]
                credits = sum(line.credits for line in lines if line.name in names)
                candidates.append(
                    (product_id, len(used & names), len(used - names), credits)
                )
            candidates.sort(
                key=lambda candidate: (-candidate[3], -candidate[1], candidate[0])
            )
            for rank, candidate in enumerate(candidates, 1):
                yield account_id, *candidate, rank

    def missing_function_ranking(self):
        for product_id, functions in self._missing.items():
            rows = [
                (
                    name,
                    len({line.account_id for line in lines}),
                    sum(line.runs for line in lines),
                    sum(line.credits for line in lines),
                )
                for name, lines in functions.items()
            ]
            rows.sort(key=lambda row: (-row[3], -row[2], row[0]))
            total = sum(row[3] for row in rows)
            running_total = 0
            for rank, row in enumerate(rows, 1):
                running_total += row[3]
                yield product_id, *row, rank, (
                    float(running_total / total) if total else None
                )

    def porting_order(self):
        for product_id, functions in self._missing.items():
            accounts_by_function = {
                name: {line.account_id for line in lines}
                for name, lines in functions.items()
            }
            uncovered, step = set().union(*accounts_by_function.values()), 0
            while uncovered:
                negated_count, name = min(
                    (-len(accounts & uncovered), name)
                    for name, accounts in accounts_by_function.items()
                )
                uncovered, step = uncovered - accounts_by_function[name], step + 1
                yield product_id, step, name, -negated_count, len(uncovered)

    def function_name_suggestions(self):
        def to_ascii_lower(name):
            return name.encode().lower().decode()

        for product_id, functions in self._missing.items():
            for name in functions:
                candidates = [
                    (
                        edit_distance(to_ascii_lower(name), to_ascii_lower(candidate)),
                        candidate,
                    )
                    for candidate in self._catalogues[product_id]
                    if abs(len(name) - len(candidate)) <= 2
                ]
                if candidates and min(candidates)[0] <= 2:
                    yield product_id, name, *reversed(min(candidates))

    def stream_missing_functions(self):
        def get_month_start(line):
            return (line.usage_month or line.received_at.date()).replace(day=1)

        for product_id, functions in self._missing.items():
            for name, all_lines in functions.items():
                for month_start, lines in group_rows(
                    all_lines, get_month_start
                ).items():
                    report_count = len({line.report_id for line in lines})
                    totals = sum(line.runs for line in lines), sum(
                        line.credits for line in lines
                    )
                    yield product_id, month_start, name, report_count, *totals
