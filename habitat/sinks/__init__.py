"""Writers for runs, manifests, quarantine folders, reports, catalog tables and topics."""
