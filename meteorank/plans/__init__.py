"""Named queries over a folder of stored tables, and whole jobs runnable from the
command line (``python -m meteorank.plans.<job> --help``)."""
