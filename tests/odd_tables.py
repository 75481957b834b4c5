"""Synthetic edge-case tables with blanks, duplicates, ties, orphaned keys and malformed text."""

import csv
import io
import random
from datetime import datetime, timedelta

from jobtide.sources.schemas import CSV_HEADER

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{BYTE ORDER MARK}"
BLANKS = [None, "", " ", f"\t{NBSP}"]
COMPANIES = [
    *(
        "Café Lab",
        "CAFE LAB",
        "cafe lab",
        "Cafe\N{COMBINING ACUTE ACCENT} Lab",
        f"Cafe{NBSP}Lab",
    ),
    *(
        "Cafe  Lab",
        "Cafe-Lab",
        "가온",
        "가옹",
        "별뫼 상사",
        "QX…",
        "QX...",
        "🙂 Co",
        "ｚ Co",
    ),
]
TITLES = [
    *(
        "Product Analyst",
        "International PM ",
        "데이터 엔지니어 (신입)",
        "ML Engineer, 경력",
    ),
    *(
        'Say "hi"',
        "Web\\App 기획",
        "two\nlines",
        "carriage\rreturn\r\n",
        "Regular research",
    ),
]
TYPES = ["인턴", "신입", "정규직", "계약직", "경력"]
SIZES = ["대기업", "중견기업", "외국계", "스타트업"]
CATEGORIES = [
    "데이터분석가",
    "데이터사이언티스트",
    "DE/ML엔지니어",
    "기획/전략",
    "기타",
]
CITIES = ["서울", "경기", "부산", "기타", "기타(미표기)", "🙂", "ｚ"]
ADDRESSES = ["판교 또는 서울", "부산 해운대", "Remote first", "remote", "아무 데나"]
SKILLS = [
    "Python",
    "SQL",
    "통계",
    "시각화",
    "AWS",
    "GCP",
    "R",
    "MySQL",
    "python",
    "Old's",
    "🙂",
    "ｚ",
]
BOARDS = ["https://a.example/openings", "http://b.example:8080/x/y?page=1"]

RULES = [
    ("employment", "인턴", "Intern", True),
    ("employment", "신입", "신입", False),
    ("employment", "정규직", "Regular", False),
    ("employment", "경력", "경력", True),
    ("city", "서울", "서울", False),
    ("city", "경기", "판교", False),
    ("city", "원격", "Remote", False),
    ("company_size", "대기업", "별뫼", False),
    ("company_size", "외국계", "CAFÉ", True),
    ("company_size", "중견기업", "X.", False),
    ("position_category", "데이터분석가", "analyst", True),
    ("position_category", "기획/전략", "pm ", True),
    ("position_category", "기획/전략", "product", True),
    ("position_category", "리서치/컨설팅", "\\", False),
    ("unused", "anything", "", False),
]
KEYWORDS = [
    ("SQL", "SQL", "언어"),
    ("R언어", "R", "언어"),
    ("Python", "Python", "언어"),
    ("파이썬", "Python", "도구"),
    ("MySQL", "MySQL", None),
    ("C++", "C++", "언어"),
    ("Power BI", "Power BI", "빈 무리"),
]

# Daylight saving time starts in New York on this date, so local time skips an hour.
START = datetime(2026, 3, 8, 1, 30)


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * 5
    rng.shuffle(rows)
    return rows


def _generate_flat_posting(rng):
    def random_text(values, max_length=None, rare_values=()):
        draw = rng.random()
        if draw < 0.06:
            return rng.choice(BLANKS)
        if draw < 0.09 and (max_length or rare_values):
            return (
                "🙂" * rng.choice([max_length, max_length + 1])
                if max_length
                else rng.choice(rare_values)
            )
        return (
            rng.choice(["", "", WIDE_SPACE])
            + rng.choice(values)
            + rng.choice(["", "", "\n"])
        )

    url = f"https://a.example/archives/{rng.randrange(60)}"
    long_url = f"https://a.example/{'x' * 240}/{rng.randrange(3)}"
    skill_names = rng.choices(
        [*SKILLS, " SQL ", "", "Pythön", "a,b"], k=rng.randrange(6)
    )
    return {
        "company": random_text(COMPANIES, 120),
        "position_name": random_text(TITLES, 200),
        "employment_type": random_text([*TYPES, ""], rare_values=["파견직"]),
        "location_detail": random_text(ADDRESSES, 255),
        "city": random_text(CITIES, 30),
        "duration": random_text(["6개월"], 100),
        "salary": random_text(["협의", "4,000만 원"], 100),
        "skills": random_text([", ".join(skill_names)], 60),
        "skill_count": rng.choice(
            [len(skill_names)] * 30 + [None, None, -128, -129, 127, 128]
        ),
        "company_size": random_text(SIZES, rare_values=["중소기업"]),
        "position_category": random_text(CATEGORIES, rare_values=["마케팅"]),
        "url": random_text(
            [url, url, url.upper(), f"{url}#comment-1", long_url, "#top"], 512
        ),
    }


def _generate_feed(rng):
    rows = []
    for row_id in range(-3, 400):
        run_id = rng.randrange(6, 18)
        rows.append(
            {
                "row_id": row_id,
                "run_id": run_id,
                "source_url": rng.choice([BOARDS[run_id % 2]] * 20 + [" ", "x" * 256]),
                "crawled_at": START
                + timedelta(days=run_id * 7 % 5, hours=rng.random() < 0.1),
                **_generate_flat_posting(rng),
            }
        )
    return _with_duplicates(rng, rows)


def _generate_exports(rng):
    def generate_csv(quoting=csv.QUOTE_MINIMAL, line_ending="\r\n"):
        buffer = io.StringIO()
        writer = csv.writer(buffer, quoting=quoting, lineterminator=line_ending)
        writer.writerow(CSV_HEADER.values())
        writer.writerows(_generate_flat_posting(rng).values() for _ in range(12))
        return buffer.getvalue()

    header = ",".join(CSV_HEADER.values())
    counts = [
        "",
        '""',
        "-0",
        "007",
        "+1",
        " 1",
        "2.5",
        "2147483647",
        "2147483648",
        "３",
        '"1\n"',
    ]
    csv_texts = [
        *(
            "",
            BOM,
            "\n\r\n",
            header,
            f"\n{header}\r\n",
            f" {header}\n",
            "url,company\na,b\n",
        ),
        *(
            BOM + generate_csv(),
            generate_csv(csv.QUOTE_ALL, "\n"),
            BOM + generate_csv() + "\n" + BOM + generate_csv(),
        ),
        *(
            generate_csv(csv.QUOTE_ALL)[:-dropped_chars]
            for dropped_chars in (1, 2, 3, 40, 90)
        ),
        header + "\n" + "".join(f'a"b,\\,,,,,,,{count},,,u\r\n' for count in counts),
        header + '\nshort,row\n,,,,,,,,,,,\n,,,,,,,,,,,,\n \n""\n',
    ]
    return [
        {"file_id": index - 1, "csv_text": text}
        for index, text in enumerate(csv_texts + csv_texts[7:8])
    ]


def _generate_stored_tables(rng):
    url_suffixes = ["", "#c-1", "#C-1", "?a#b"]
    postings = [
        {
            "id": index * 3,
            "company_id": rng.choice([1, 1, rng.randrange(18)]),
            "crawl_log_id": rng.randrange(11),
            "position_name": rng.choice([*TITLES, ""]),
            "position_category": rng.choice([*CATEGORIES, "옛 분류", "Z"]),
            "employment_type": rng.choice(
                [*TYPES, None, None, "", "신입 ", "기타(미표기)"]
            ),
            "city": rng.choice([*CITIES, None, None, ""]),
            "location_detail": rng.choice(ADDRESSES + BLANKS),
            "duration": rng.choice(BLANKS),
            "salary": rng.choice(["협의", *BLANKS]),
            "skill_count": rng.choice([0, 0, 1, 2, 3, 4, -5, 200]),
            "url": f"https://a.example/archives/{index // 4}{url_suffixes[index % 4]}",
            "created_at": datetime(rng.choice([2024, 2026]), 1, 1)
            - rng.choice([0, 1]) * timedelta.resolution,
        }
        for index in range(160)
        if index % 7
    ]
    postings.append({**postings[0], "id": 1, "url": "HTTPS://a.example/archives/2"})
    posting_skills = [
        (posting_id, name)
        for posting_id in range(0, 510, 3)
        for name in rng.choices(SKILLS, k=rng.choice([0, 1, 2, 3, 9]))
    ]
    return {
        "crawl_log": [
            {
                "id": run_id,
                "crawled_at": datetime(2025, [1, 2, 3, 5, 12][run_id % 5], 28),
                "total_rows": run_id,
            }
            for run_id in range(1, 10)
        ],
        "company": [
            {
                "id": company_id,
                "company_name": name,
                "company_size": rng.choice([*SIZES, "소기업"]),
            }
            for company_id, name in enumerate(
                [*COMPANIES[1:4], " 가온", *COMPANIES[9:], *"ABCDEFG"], 1
            )
        ],
        "job_posting": postings,
        "job_skill": [
            {"id": index * 2, "posting_id": posting_id, "skill_name": name}
            for index, (posting_id, name) in enumerate(posting_skills)
        ],
        "delete_request": [
            {"request_id": request_id, **target}
            for request_id, target in enumerate(
                [
                    *({}, {"company_id": 2}, {"company_id": 2}, {"company_id": 0}),
                    *({"crawl_log_id": 10}, {"crawl_log_id": 3, "posting_id": 6}),
                    *({"posting_id": posting_id} for posting_id in range(0, 510, 15)),
                ]
            )
        ],
    }


def _generate_list_html(rng):
    def generate_link():
        path = f"archives/{rng.randrange(14)}"
        href = rng.choice(
            [f"/{path}"] * 4
            + [
                f"https://a.example/{path}",
                f"//a.example/{path}",
                f"../x/../{path}",
                f"/{path}/.",
            ]
            + [
                f"/{path}#c",
                f"/{path}?a=1&amp;b=/../",
                f"&#47;{path}",
                "/archives/tag",
                path,
            ]
        )
        attributes = rng.choice(
            ['href="{}"', "id=x HREF='{}'", 'title="a > href=b" href = {} x']
        )
        title = rng.choice(
            ["{}｜{}"] * 3 + ["<b> {} </b>&#65372;<i>&nbsp;{}</i>", "{}｜{}｜2"]
        )
        title = rng.choice(
            [title] * 6 + ["｜{1}", "{0}｜ ", "{}|{}", "가｜나다", "<img alt='a｜bcd'>"]
        )
        title = title.format(rng.choice(COMPANIES), rng.choice(TITLES))
        anchor = f"<a {attributes.format(href)}>{title}</A>"
        return rng.choice(["{}"] * 6 + ["<!-- {} -->", "<script>{}</script>"]).format(
            anchor
        )

    links = "<li>".join(generate_link() for _ in range(9))
    return (
        f"<!DOCTYPE html><abbr href='/archives/1'>x</abbr><a name=top>1 < 2</a>{links}"
    )


def _generate_detail_html(rng):
    def generate_field():
        label = rng.choice(
            "근무형태 고용형태 근무지역 주소 근무기간 계약기간 급여 연봉 월급".split()
        )
        label = rng.choice([label] * 6 + ["근무 \n위치", "회사주소"])
        separator = rng.choice([": ", "：", "&nbsp;: ", ":</b> <b>", " "])
        values = [
            "협의",
            "네 글자",
            "🙂" * 3,
            "가" * 119 + " 나",
            "Internship",
            "신입 사원 ",
            *ADDRESSES,
        ]
        return f"<li><b>{label}{separator}{rng.choice(values)}</b>\r\n"

    keywords = rng.sample(
        ["MySQL", "SQL에", "Python3", "파이썬", "R언어", "C++", "Power&nbsp;BI"], 3
    )
    body = (
        f"<div>{'소' * rng.choice([0, 498, 499])}서울 &lt;b&gt; {' '.join(keywords)}</div>"
        f"<script>'</div> 급여: 가짜 금액'</script><!-- </div> -->{''.join(generate_field() for _ in range(5))}"
    )
    container = rng.choice(
        [
            '<div class="a entry-content">{}</div>',
            "<SECTION CLASS=fusion-post-content>{}</section><p class=post-content>둘째</p>",
            "<div class='post-content'>{}",
            '<div data-class="entry-content" class="Entry-Content">{}</div>',
            '<div class="entry-content"><img src=x></div>{}',
        ]
    )
    head = "<title>제목</title><style>.entry-content{}</style>"
    return f"{head}{container.format(body)}<aside>판교</aside>"


def _generate_fetches(rng, count, page_factory):
    rows = [
        {
            "fetch_id": fetch_id,
            "run_id": rng.randrange(1, 5),
            "attempt": rng.choice([1, 1, 2]),
            "http_status": rng.choice([200] * 9 + [429, 503, None]),
            "fetched_at": START + timedelta(minutes=rng.randrange(180)),
            **page_factory(),
            **rng.choice([{}] * 12 + [{"html": None}, {"html": ""}]),
        }
        for fetch_id in range(count)
    ]
    return _with_duplicates(rng, rows)


def _generate_pages(rng):
    def generate_list_page():
        page_no = rng.randrange(1, 4)
        return {
            "page_no": page_no,
            "url": f"{rng.choice(BOARDS)}#{page_no}",
            "html": _generate_list_html(rng),
        }

    def generate_detail_page():
        return {
            "url": f"https://a.example/archives/{rng.randrange(16)}",
            "html": _generate_detail_html(rng),
        }

    single_link_html = "<a href='https://a.example/archives/1'>Acme｜Analyst</a>"
    return {
        "list_page": [
            *_generate_fetches(rng, 24, generate_list_page),
            {"fetch_id": 100, "run_id": 5, "html": "<p>no postings</p>"},
            *(
                {"fetch_id": 100 + run_id, "run_id": run_id, "html": single_link_html}
                for run_id in (6, 7, 8)
            ),
            {
                "fetch_id": 110,
                "run_id": 8,
                "page_no": 2,
                "url": "second",
                "http_status": 429,
            },
        ],
        "detail_page": [
            *_generate_fetches(rng, 90, generate_detail_page),
            *(
                {
                    "fetch_id": 100 + run_id,
                    "run_id": run_id,
                    "url": "https://a.example/archives/1",
                    "html": "",
                }
                for run_id in (7, 8, 9)
            ),
        ],
    }


def build_tables(seed):
    """Generate all tables as a dict mapping each table name to its list of rows."""
    rng = random.Random(seed)
    rule_columns = ("rule_id", "rule_set", "label_name", "keyword", "ignore_case")
    keyword_columns = ("keyword_id", "keyword", "skill_name", "skill_group")
    return {
        **_generate_pages(rng),
        **_generate_stored_tables(rng),
        "posting_feed": _generate_feed(rng),
        "export_file": _generate_exports(rng),
        "label_rule": [
            dict(zip(rule_columns, (n, *rule))) for n, rule in enumerate(RULES)
        ][::-1],
        "skill_keyword": [
            dict(zip(keyword_columns, (n, *keyword)))
            for n, keyword in enumerate(KEYWORDS)
        ][::-1],
    }
