-- uses: register_entries
SELECT tail_std, manufacturer, model, typecode, registry FROM register_entries
