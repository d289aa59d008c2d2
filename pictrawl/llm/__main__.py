"""Run one corpus query by name on a folder of the corpus tables, and save its result as a table."""

from argparse import ArgumentParser

from pictrawl.llm.queries import QUERIES
from pictrawl.session import build_session
from pictrawl.sinks.tables import save_table

if __name__ == "__main__":
    parser = ArgumentParser(prog="pictrawl.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("--data", default=".", help="the folder of the corpus tables")
    parser.add_argument(
        "--output",
        required=True,
        help="the result is saved in a subfolder named after the query",
    )
    options = parser.parse_args()
    result = QUERIES[options.name](build_session(), options.data)
    save_table(result, f"{options.output}/{options.name}").show(truncate=40)
