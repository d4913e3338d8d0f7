"""Fetch, clean, search and analyse film catalogues with Apache Spark."""

import sys

from pyspark import cloudpickle

from filmloom.cleaning.jobs import clean_and_save
from filmloom.cleaning.rules import clean
from filmloom.ingest.extraction import extract
from filmloom.plans.analysis import write_analysis, write_chart_tables
from filmloom.plans.runs import full_run
from filmloom.reports.franchises import franchise_vs_standalone, top_franchises
from filmloom.reports.people import top_directors
from filmloom.reports.rankings import best_and_worst, rank_films, with_returns
from filmloom.reports.summary import summary_statistics
from filmloom.search.criteria import Search, search_films
from filmloom.session import session_builder
from filmloom.sources.csv_tables import write_csv
from filmloom.sources.saved_files import load_catalog, load_raw
from filmloom.sources.tables import filtered, read_table
from filmloom.workspace import materialize

__all__ = [
    "Search",
    "best_and_worst",
    "clean",
    "clean_and_save",
    "extract",
    "filtered",
    "franchise_vs_standalone",
    "full_run",
    "load_catalog",
    "load_raw",
    "materialize",
    "rank_films",
    "read_table",
    "search_films",
    "session_builder",
    "summary_statistics",
    "top_directors",
    "top_franchises",
    "with_returns",
    "write_analysis",
    "write_chart_tables",
    "write_csv",
]

# Pickle the few helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
