-- Every export line, repeats kept.
SELECT * FROM delivery_export
