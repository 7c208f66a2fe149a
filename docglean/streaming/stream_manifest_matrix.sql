-- uses: manifests
SELECT product_id, variant, library, version, manifest_id FROM pins
