"""Bronze layer jobs: discovering, auditing and archiving source files."""
