"""DataFrame plans for the month-end report: security master, positions, ledger and sections."""
