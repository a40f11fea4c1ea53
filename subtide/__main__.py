"""Entry point for `python -m subtide` and `spark-submit`."""

from subtide.cli import main

raise SystemExit(main())
