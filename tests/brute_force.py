"""Row-by-row, standard-library reference implementations of jobs that SQL cannot express."""

import csv
import io
import re
from collections import Counter, defaultdict
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

from jobtide.sources.schemas import CSV_HEADER, POSTING_COLUMNS
from tests.support import read_table_rows


class Tokens(HTMLParser):
    """Tokenize HTML into ("start", name, attributes), ("end", name, {}) and ("text", text, {})."""

    def __init__(self, html):
        super().__init__()
        self.found = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.found.append(
            ("start", tag, {name: value or "" for name, value in reversed(attrs)})
        )

    def handle_endtag(self, tag):
        self.found.append(("end", tag, {}))

    def handle_comment(self, data):
        self.found.append(("comment", None, {}))

    handle_decl = handle_comment

    def handle_data(self, data):
        if self.cdata_elem in ("script", "style"):
            return
        if self.found and self.found[-1][0] == "text":
            data = self.found.pop()[1] + data
        self.found.append(("text", data, {}))


def extract_text_nodes(tokens, start):
    depth, nodes = 0, []
    for kind, value, _ in tokens[start:]:
        if kind == "text":
            nodes.append(value)
        elif value == tokens[start][1]:
            depth += 1 if kind == "start" else -1
            if depth == 0:
                break
    return nodes


def content(html):
    tokens = Tokens(html).found
    for index, (_, _, attributes) in enumerate(tokens):
        if any(
            name in attributes.get("class", "")
            for name in ("entry-content", "post-content")
        ):
            return {
                "has_container": True,
                "content_text": "\n".join(extract_text_nodes(tokens, index)),
            }
    nodes = [value for kind, value, _ in tokens if kind == "text"]
    return {"has_container": False, "content_text": "\n".join(nodes)}


def read_unique_fetches(folder, table):
    fetches_by_id = {row["fetch_id"]: row for row in read_table_rows(folder, table)}
    return [fetches_by_id[fetch_id] for fetch_id in sorted(fetches_by_id)]


def is_good(fetch):
    return fetch["http_status"] == 200 and fetch["html"] is not None


def select_columns(rows, columns):
    return [{name: row[name] for name in columns} for row in rows]


@cache
def links(folder):
    rows = []
    for fetch in filter(is_good, read_unique_fetches(folder, "list_page")):
        tokens = Tokens(fetch["html"]).found
        origin = "{0.scheme}://{0.netloc}/".format(urlsplit(fetch["url"]))
        anchors = [
            (index, attributes["href"])
            for index, (_, name, attributes) in enumerate(tokens)
            if name == "a" and re.search("/archives/[0-9]", attributes.get("href", ""))
        ]
        rows += [
            {
                **fetch,
                "link_no": link_no,
                "url": href if href.startswith("http") else urljoin(origin, href),
                "title": "".join(
                    node.strip() for node in extract_text_nodes(tokens, index)
                ),
            }
            for link_no, (index, href) in enumerate(anchors, start=1)
        ]
    return rows


@cache
def _read_label_rules(folder):
    return sorted(
        read_table_rows(folder, "label_rule"), key=lambda rule: rule["rule_id"]
    )


def label(folder, rule_set, text, default=None):
    for rule in _read_label_rules(folder):
        normalize = str.lower if rule["ignore_case"] else str
        matches = text is not None and normalize(rule["keyword"]) in normalize(text)
        if matches and rule["rule_set"] == rule_set:
            return rule["label_name"]
    return default


@cache
def listings(folder):
    listings_by_key = {}
    for link in sorted(links(folder), key=lambda link: link["page_no"], reverse=True):
        company, separator, position = (
            part.strip() or None for part in link["title"].partition("｜")
        )
        key = link["run_id"], link["url"]
        is_earlier = (
            key not in listings_by_key
            or link["page_no"] < listings_by_key[key]["page_no"]
        )
        if separator and len(link["title"]) >= 5 and is_earlier:
            listings_by_key[key] = {
                **link,
                "company": company,
                "position_name": position,
                "company_size": label(folder, "company_size", company, "스타트업"),
                "position_category": label(
                    folder, "position_category", position, "기타"
                ),
            }
    return listings_by_key


def _extract_labeled_value(text, *labels):
    suffixes = (re.split(rf"{name}\s*[:：]", text, maxsplit=1)[1:] for name in labels)
    lines = (
        suffix.lstrip().partition("\n")[0].rstrip()
        for parts in suffixes
        for suffix in parts
    )
    return next((line[:120] for line in lines if len(line) >= 4), None)


@cache
def details(folder):
    keywords = sorted(
        read_table_rows(folder, "skill_keyword"), key=lambda row: row["keyword_id"]
    )
    pages = {}
    for fetch in filter(is_good, reversed(read_unique_fetches(folder, "detail_page"))):
        page = {**fetch, **content(fetch["html"])}
        text = page["content_text"]
        address = _extract_labeled_value(text, "근무지역", r"근무\s*위치", "주소")
        skills = Counter(
            row["skill_name"] for row in keywords if row["keyword"] in text
        )
        pages[fetch["run_id"], fetch["url"]] = page | {
            "employment_raw": _extract_labeled_value(text, "근무형태", "고용형태"),
            "location_detail": address,
            "duration": _extract_labeled_value(text, "근무기간", "계약기간"),
            "salary": _extract_labeled_value(text, "급여", "연봉", "월급"),
            "city": label(folder, "city", address or text[:500], "기타"),
            "basis": "location" if address else "body",
            "skills": ", ".join(skills) or None,
            "skill_count": len(skills),
        }
    return pages


def postings(folder):
    rows = []
    for key, listing in listings(folder).items():
        row = dict.fromkeys(POSTING_COLUMNS) | {"skill_count": 0, "basis": None}
        if page := details(folder).get(key):
            employment_raw = page["employment_raw"]
            row |= page | listing | {"basis": "field" if employment_raw else "title"}
            row["employment_type"] = label(
                folder, "employment", employment_raw or listing["position_name"]
            )
        rows.append(
            row
            | select_columns([listing], ["run_id", "url", "company", "position_name"])[
                0
            ]
        )
    return rows


def summarize_crawl_runs(folder):
    fetches_by_run = defaultdict(list)
    for fetch in read_unique_fetches(folder, "list_page"):
        fetches_by_run[fetch["run_id"]].append(fetch)
    for run_id, fetches in fetches_by_run.items():
        listing_keys = [key for key in listings(folder) if key[0] == run_id]
        num_missing = sum(key not in details(folder) for key in listing_keys)
        pages = {fetch["page_no"] for fetch in fetches}
        is_complete = not num_missing and pages == {
            fetch["page_no"] for fetch in fetches if is_good(fetch)
        }
        yield {
            "run_id": run_id,
            "crawled_at": min(fetch["fetched_at"] for fetch in fetches),
            "source_url": min(fetches, key=lambda fetch: fetch["page_no"])["url"],
            "total_pages": len(pages),
            "total_rows": len(listing_keys),
            "missing_details": num_missing,
            "status": (
                "failed"
                if num_missing == len(listing_keys)
                else "success" if is_complete else "partial"
            ),
        }


def build_crawl_feed(folder):
    """Build a feed of postings, ordered by run and listing position."""

    def sort_key(posting):
        listing = listings(folder)[posting["run_id"], posting["url"]]
        return (
            posting["run_id"],
            listing["page_no"],
            listing["fetch_id"],
            listing["link_no"],
        )

    runs = {run["run_id"]: run for run in summarize_crawl_runs(folder)}
    rows = enumerate(sorted(postings(folder), key=sort_key), start=1)
    feed = (row | runs[row["run_id"]] | {"row_id": row_id} for row_id, row in rows)
    return select_columns(
        feed, ["row_id", "run_id", "source_url", "crawled_at", *POSTING_COLUMNS]
    )


def worklist(folder):
    for kind in ("list", "detail"):
        attempts_by_key = defaultdict(list)
        for fetch in read_unique_fetches(folder, f"{kind}_page"):
            attempts_by_key[fetch["run_id"], fetch["url"]].append(fetch)
        for run_id, url in (
            list(attempts_by_key) if kind == "list" else listings(folder)
        ):
            attempts = attempts_by_key[run_id, url]
            if not any(map(is_good, attempts)):
                last_status = attempts[-1]["http_status"] if attempts else None
                yield dict(
                    run_id=run_id,
                    kind=kind,
                    url=url,
                    attempts=len(attempts),
                    last_status=last_status,
                )


def parse_csv_records(text):
    """Parse CSV text into lists of fields, with None for a record with an unterminated quote."""
    # Mask bare carriage returns, which the csv module would treat as record terminators.
    masked = re.sub("\r(?!\n)", "\x01", text.removeprefix("\N{BYTE ORDER MARK}"))
    *records, last = csv.reader(io.StringIO(masked + "\nEND", newline=""))
    restored = [
        [field.replace("\x01", "\r") for field in record]
        for record in records
        if record
    ]
    return restored if last == ["END"] else [*restored, None]


def ingest_exports(folder):
    """Return the valid records from all exports and the quarantined row count per file."""
    valid_rows, quarantine_counts = [], Counter()
    for file in read_table_rows(folder, "export_file"):
        header, *records = parse_csv_records(file["csv_text"]) or [None]
        if header != list(CSV_HEADER.values()):
            quarantine_counts[file["file_id"]] += 1
            continue
        for record in records:
            count = (record[8] or "0") if record and len(record) == 12 else ""
            if re.fullmatch("-?[0-9]+", count) and -(2**31) <= int(count) < 2**31:
                row = {
                    name: field or None for name, field in zip(POSTING_COLUMNS, record)
                }
                row["skill_count"] = row["skill_count"] and int(count)
                valid_rows.append({"file_id": file["file_id"], **row})
            else:
                quarantine_counts[file["file_id"]] += 1
    return valid_rows, quarantine_counts


def build_export_feed(folder):
    """Build a feed from the valid export records, treating each file as a run."""
    export_times = {
        file["file_id"]: file["exported_at"]
        for file in read_table_rows(folder, "export_file")
    }
    records = sorted(ingest_exports(folder)[0], key=lambda record: record["file_id"])
    return [
        {
            "row_id": row_id,
            "run_id": record["file_id"],
            "crawled_at": export_times[record["file_id"]],
        }
        | {
            "source_url": f"export:{record['file_id']}",
            **select_columns([record], POSTING_COLUMNS)[0],
        }
        for row_id, record in enumerate(records, start=1)
    ]


def percent(count, total):
    return (2000 * count + total) // (2 * total) / 10 if total else None


def market_report(folder):
    rows, _ = ingest_exports(folder)
    sections = defaultdict(Counter, total=Counter(postings=len(rows)))
    for row in rows:
        for name in ("position_category", "employment_type", "company_size", "city"):
            sections[name][(row[name] or "").strip() or "기타(미표기)"] += 1
        sections["company"].update({(row["company"] or "").strip()} - {""})
        sections["skill"].update(
            {name.strip() for name in (row["skills"] or "").split(", ")} - {""}
        )
    for entry in read_table_rows(folder, "skill_keyword"):
        if entry["skill_group"] is not None:
            name = entry["skill_name"]
            sections[f"group:{entry['skill_group']}"][name] = sections["skill"][name]
    for section, counts in sections.items():
        ranked = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))
        limit = {"skill": 20, "company": 10}.get(section)
        for rank, (item, count) in enumerate(ranked[:limit], start=1):
            pct = percent(count, len(rows))
            yield dict(
                section=section, item=item, posting_count=count, pct=pct, item_rank=rank
            )
