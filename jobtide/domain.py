"""Job board domain constants: enum values, defaults and tracked skills."""

# Enum values for the stored tables. Declaration order is also their sort order.
LARGE, MID_SIZE, FOREIGN, STARTUP = COMPANY_SIZES = (
    "대기업",
    "중견기업",
    "외국계",
    "스타트업",
)
EMPLOYMENT_TYPES = ("인턴", "신입", "정규직", "계약직", "경력")
POSITION_CATEGORIES = (
    "데이터분석가",
    "데이터사이언티스트",
    "DE/ML엔지니어",
    "기획/전략",
    "리서치/컨설팅",
    "기타",
)

# Labels referenced directly by reports.
ANALYST = "데이터분석가"
SCIENTIST = "데이터사이언티스트"
ENTRY_LEVEL_TYPES = ("인턴", "신입")
SEOUL = "서울"
CAPITAL_REGION = ("서울", "경기")

# "Other" is the fallback when no rule matches; "not stated" labels missing values in reports.
OTHER = "기타"
NOT_STATED = "기타(미표기)"

# Skills compared in reports, and the recommended learning order for beginners.
CORE_SKILLS = ("Python", "SQL", "머신러닝", "PyTorch", "Airflow")
SKILL_PANELS = {
    "languages": ("Python", "SQL", "R", "TensorFlow", "PyTorch"),
    "cloud_infra": (
        "Airflow",
        "AWS",
        "데이터 파이프라인",
        "Spark",
        "GCP",
        "BigQuery",
        "Azure",
        "ETL",
    ),
}
STUDY_PLAN = (("Python",), ("SQL",), ("통계",), ("시각화",), ("AWS", "GCP"))
