"""Load orchestration: window selection and the pipeline steps from source to run ledger."""
