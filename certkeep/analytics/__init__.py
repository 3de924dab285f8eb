"""Analytics for planning: compliance rates, renewals, exam outcomes and the review backlog."""
