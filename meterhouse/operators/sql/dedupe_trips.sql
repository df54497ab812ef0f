select * from deduped
