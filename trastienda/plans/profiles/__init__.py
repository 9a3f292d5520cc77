"""Customer profiles: enrichment from support calls, cleaning, and audits of both steps."""
