"""Output sinks: tables whose writes can be safely retried after a failure."""
