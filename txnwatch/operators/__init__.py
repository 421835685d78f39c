"""DataFrame operators of the monitoring chain."""
