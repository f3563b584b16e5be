"""Query plans: the load from the export, the sales reports and the analytics."""
