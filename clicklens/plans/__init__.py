"""Jobs: each reads the tables under a folder (``<dir>/<name>.parquet``),
runs its operators as one lazy plan and returns the result DataFrame.
Jobs with sinks write under a fresh run folder in ``spark.checkpoint.dir``
and return what they wrote, read back.

Beside the job modules, ``<job>.sql`` files state in DuckDB SQL what a job
returns, over views named like the tables; they serve as independent
checks of the Spark plans.
"""

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def expected_sql() -> dict:
    """``{job name: DuckDB SQL}`` for every job with a SQL statement."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out


def job(name: str):
    """The job function called ``name`` in one of the job modules."""
    from clicklens.plans import engagement, history, hits, journeys, legacy, privacy, store, streams, traffic

    for module in (history, hits, traffic, engagement, journeys, legacy, privacy, store, streams):
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)
