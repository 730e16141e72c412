-- uses: reconcile_delivery
SELECT * FROM reconcile_delivery
