-- The broken rules of every raw record, in rule order.
SELECT topic, "partition", "offset", reasons FROM judged
