FROM ${feed_messages}
QUALIFY revision = max(revision) OVER (PARTITION BY invoice_no)
