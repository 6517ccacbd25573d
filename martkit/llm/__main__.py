"""Run a corpus job from the command line: `python -m martkit.llm JOB SOURCE_DIR [options]`."""

from martkit.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
