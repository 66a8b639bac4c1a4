"""Data-quality checks on the delivered files and on the order log."""
