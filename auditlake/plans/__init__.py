"""End-to-end batch jobs that read one stage of the data lake and write the next."""
