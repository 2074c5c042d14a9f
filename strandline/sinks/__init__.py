"""Writers: region-partitioned record tables, SAM/FASTQ/BED/VCF text and
plain tables. Every writer refuses an existing output path."""
