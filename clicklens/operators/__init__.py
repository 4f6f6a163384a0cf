"""DataFrame-to-DataFrame operators: parsing, first-seen flags, session
engagement, reports and the wide-column codec."""
