-- However the payments were batched, the result is that of the batch job.
{{installment_features}}
