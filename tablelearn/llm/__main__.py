"""Run a corpus job on a folder of tables."""

from collections.abc import Sequence

from tablelearn import cli
from tablelearn.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(argv, modules=[jobs])


if __name__ == "__main__":
    main()
