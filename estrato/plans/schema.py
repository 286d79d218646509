"""Column names of the literacy lake's entities."""

# Shares of students per proficiency level, levels 0 to 8.
LEVELS = [f"proporcao_aluno_nivel_{i}" for i in range(9)]

# Target literacy rate for each year from 2024 to 2030.
TARGET_YEARS = list(range(2024, 2031))
TARGET_PREFIX = "meta_alfabetizacao_"
TARGETS = [f"{TARGET_PREFIX}{y}" for y in TARGET_YEARS]

# Coded columns of each source table that the dictionary decodes.
STUDENT_CODED = ["serie", "rede", "presenca", "preenchimento_caderno", "alfabetizado"]
RESULT_CODED = ["serie", "rede"]

# Label of a literate student and of a present one.
YES = "Sim"
NO = "Não"

# Networks covered by the target network label 'Pública'.
PUBLIC_NETWORK = "Pública"
PUBLIC_NETWORKS = ["Federal", "Estadual", "Municipal"]

# Lineage stamped on every Bronze row.
BRONZE_SOURCE = "basedosdados_batch"

STUDENT_COLUMNS = [
    "ano",
    "id_municipio",
    "id_municipio_nome",
    "id_escola",
    "id_aluno",
    "caderno",
    "serie",
    "rede",
    "presenca",
    "preenchimento_caderno",
    "alfabetizado",
    "proficiencia",
    "peso_aluno",
]

# Bronze entity names, in the order the extract job stores them.
BRONZE_ENTITIES = [
    "uf",
    "municipio",
    "meta_alfabetizacao_brasil",
    "meta_alfabetizacao_uf",
    "meta_alfabetizacao_municipio",
    "dados_alunos",
]
EVENTS_ENTITY = "streaming_eventos"

# Business key of a student record and the columns that must never be missing.
STUDENT_KEY = ["id_aluno", "ano"]
STUDENT_CRITICAL = ["id_municipio", "ano", "id_aluno"]
