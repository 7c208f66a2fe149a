-- uses: manifests
SELECT manifest_id, section_pos, entry_pos, product_id, runtime, section, library, version,
       base_version, is_gpu, variant
FROM entries
