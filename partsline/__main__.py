"""Run a job from the shell.

    python -m partsline --list
    python -m partsline JOB DATA_FOLDER OUTPUT_PATH [--replace] [OPTION=VALUE ...]
    python -m partsline run_JOB [OPTION=VALUE ...]

The first form lists all jobs with their options.  The second writes a job's result as Parquet to a new path; an output that
exists is kept, unless ``--replace`` is given.  Jobs named ``run_...`` write all their outputs themselves, and append where
they build on earlier runs.  Their paths are options, for example:

    python -m partsline run_store_refresh store_pages=pages.parquet products=products output=report earlier=old.csv
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from partsline.plans import (catalog, competitors, crawl, exports, graphs, models, price_list, prices, products, refresh,
                             reports)
from partsline.session import build_session
from partsline.streaming import jobs as streaming

MODULES = (catalog, competitors, crawl, exports, graphs, models, price_list, prices, products, refresh, reports, streaming)
# What an option may be, by the annotation of the parameter.
OPTION_TYPES = {"str": str, "str | None": str, "int": int, "float": float}


def _options(job: Callable) -> dict[str, inspect.Parameter]:
    """The parameters of a job besides the session that the shell can give."""
    given = list(inspect.signature(job).parameters.values())[1:]
    return {p.name: p for p in given if p.annotation in OPTION_TYPES}


def registry() -> dict[str, Callable]:
    """Every job by function name: (spark, data folder) -> DataFrame, or run_... with paths."""
    jobs = {}
    for module in MODULES:
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if job.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(job).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if name.startswith("run_"):
                if required[:1] == ["spark"] and set(required[1:]) <= set(_options(job)):
                    jobs[name] = job
            elif required == ["spark", "folder"]:
                jobs[name] = job
    return jobs


def parse_options(job: Callable, words: list[str]) -> dict[str, object]:
    """Options of the form name=value, converted to what the job expects."""
    known, options = _options(job), {}
    for word in words:
        name, equals, value = word.partition("=")
        if not equals or name not in known:
            raise SystemExit(f"unknown option {word!r}; known: {', '.join(known)}")
        options[name] = OPTION_TYPES[known[name].annotation](value)
    return options


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="partsline", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("words", nargs="*", metavar="path or option=value")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--replace", action="store_true")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(arguments)
    jobs = registry()
    if args.list or not args.job:
        print("\n".join(f"{name} {' '.join(f'{o}=' for o in _options(job) if o != 'folder')}".rstrip() for name, job in sorted(jobs.items())))
        return
    if args.job not in jobs:
        raise SystemExit(f"unknown job {args.job!r}; --list names all jobs")
    job = jobs[args.job]
    if args.job.startswith("run_"):
        options = parse_options(job, args.words)
        missing = [n for n, p in _options(job).items() if p.default is inspect.Parameter.empty and n not in options]
        if missing:
            raise SystemExit(f"missing options: {', '.join(missing)}")
        job(build_session(args.master), **options)
        return
    if len(args.words) < 2:
        raise SystemExit("a data folder and an output path are needed")
    folder, output, *words = args.words
    options = parse_options(job, words)
    job(build_session(args.master), folder, **options).write.mode("overwrite" if args.replace else "errorifexists").parquet(output)


if __name__ == "__main__":
    main()
