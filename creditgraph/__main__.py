"""Run one job from the command line and store its result.

    python -m creditgraph catalogue_graph.merged_edges /data/catalogue /data/out/edges

The job is `<module>.<function>` from `creditgraph.plans`; it reads the tables
in the data folder and its result is written as Parquet to the output path
(overwriting).  Spark settings come from `spark-submit` or the environment;
set `spark.checkpoint.dir` to a shared folder.
"""

from __future__ import annotations

import argparse
import importlib

from creditgraph.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m creditgraph", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in creditgraph.plans, e.g. catalogue_graph.merged_edges")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("output", help="where the result is written as Parquet")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(".")
    module = importlib.import_module(f"creditgraph.plans.{module_name}")
    job = getattr(module, function_name)
    spark = build_session()
    job(spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
