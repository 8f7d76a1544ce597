"""Advisory team data from the warehouse's month-end text tables."""
