"""Reading tables and message topics; writing result tables and topics."""
