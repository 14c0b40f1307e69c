"""Run one corpus job on a data folder and store its result."""

import argparse
import inspect

from tallyhouse.llm import queries
from tallyhouse.llm.derivatives import convert_archives
from tallyhouse.session import build_session

JOBS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    parser.add_argument("job", choices=[*JOBS, convert_archives.__name__])
    parser.add_argument(
        "--data", required=True, help="folder of the input tables, or of WARC files"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args()
    if args.job in JOBS:
        JOBS[args.job](build_session(), args.data).write.parquet(args.output)
    else:
        convert_archives(build_session(), args.data, args.output)
