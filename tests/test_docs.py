"""Tests that the documentation covers every job and feature."""

from pathlib import Path

from lendloom.features.catalog import FEATURE_TABLES
from lendloom.jobs import JOBS, get_job_summary

DOCS_DIR = Path(__file__).parents[1] / "docs"


def test_every_job_is_documented_with_summary():
    text = (DOCS_DIR / "jobs.md").read_text(encoding="utf-8")
    for name, job in JOBS.items():
        assert f"`{name}`" in text and get_job_summary(job) in text


def test_every_feature_is_in_the_glossary():
    text = (DOCS_DIR / "features.md").read_text(encoding="utf-8")
    for table in FEATURE_TABLES:
        assert [name for name in table.features if f"`{name}`" not in text] == []
