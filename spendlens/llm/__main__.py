"""Run one of the corpus reports from the command line: ``python -m spendlens.llm``."""

import inspect

from spendlens.cli import main
from spendlens.llm import queries

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
    and "data_dir" in inspect.signature(function).parameters
}

if __name__ == "__main__":
    main(jobs=REPORTS)
