-- uses: flagged_papers
SELECT
    id,
    if(coalesce(authors, '') = '', 0, len(string_split(authors, ',')))::INT AS n_authors,
    length(coalesce(title, ''))::INT AS title_chars,
    len(regexp_extract_all(spaced_title, '[^ ]+'))::INT AS title_words,
    starts_with(coalesce(doi, ''), '10.')::INT AS has_doi,
    coalesce(year, 2020)::BIGINT - 2016 AS year_offset,
    (dense_rank() OVER (ORDER BY coalesce(venue, 'na')) - 1)::INT AS venue_code,
    contains(lower_title, 'answer set')::INT AS kw_answer_set,
    contains(lower_title, 'asp')::INT AS kw_asp,
    contains(lower_title, 'logic program')::INT AS kw_logic_program,
    contains(lower_title, 'neural')::INT AS kw_neural,
    contains(lower_title, 'deep')::INT AS kw_deep,
    contains(lower_title, 'explain')::INT AS kw_explain,
    contains(lower_title, 'probabilist')::INT AS kw_probabilist,
    contains(lower_title, 'reasoning')::INT AS kw_reasoning,
    contains(lower_title, 'constraint')::INT AS kw_constraint,
    contains(lower_title, 'ontolog')::INT AS kw_ontolog,
    contains(lower_title, 'argument')::INT AS kw_argument,
    contains(lower_title, 'planning')::INT AS kw_planning
FROM flagged_papers
