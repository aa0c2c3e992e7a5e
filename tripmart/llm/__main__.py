"""Entry point for running a single text operator with `python -m tripmart.llm` or `spark-submit`."""

from tripmart.llm.commands import main

main()
