"""The entry point for ``python -m auditlake`` and for ``spark-submit``."""

from auditlake.cli import main

main()
