"""Run a corpus query over a data folder and save its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from filmloom.llm import queries
from filmloom.session import session_builder
from filmloom.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: func
        for name, func in inspect.getmembers(queries, inspect.isfunction)
        if func.__module__ == queries.__name__
        and "data_dir" in inspect.signature(func).parameters
    }
    parser = argparse.ArgumentParser(prog="python -m filmloom.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="where `<name>.parquet` and any other files go")
    args = parser.parse_args(argv)

    query = queries_by_name[args.name]
    query_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    write_table(
        query(session_builder().getOrCreate(), args.data_dir, **query_kwargs),
        args.output,
        args.name,
    )


if __name__ == "__main__":
    main()
