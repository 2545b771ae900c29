"""Display labels used in the sales team's tables and reports."""

from typing import NamedTuple

# Customer or seller status, keyed by the ERP's blocked flag.
STATUS_NAMES = {1: "Bloqueado", 0: "Ativo"}

# Placeholders for missing attributes, so that incomplete records stay in the model.
NOT_INFORMED = "Não informado"
NO_GROUP = "Sem grupo"
NO_SUPERVISOR = "Sem supervisor"
NO_LAYOUT = "Sem layout cadastrado"
NO_BRANCH = "Sem estabelecimento vinculado"
UNKNOWN_BRANCH = "Estabelecimento não identificado"
NO_PURCHASE = "Sem compra"
NO_CHANNEL_PURCHASE = "Sem compra no portal"

# Report headings.
OTHER_CHANNELS = "Outros"
CURRENT_YEAR = "Ano atual"
PREVIOUS_YEAR = "Ano anterior"
TOTAL = "Total"
MONTH_NAMES = (
    "jan",
    "fev",
    "mar",
    "abr",
    "mai",
    "jun",
    "jul",
    "ago",
    "set",
    "out",
    "nov",
    "dez",
)

# Boolean values in portal exports.
YES = "Sim"
NO = "Não"

# Funnel states, ordered by progress towards a channel purchase.
ABSENT = "Ausente"
UNREGISTERED = "Sem cadastro interno"
NOT_INTEGRATED = "Não integrado"
INTEGRATED_IDLE = "Integrado sem compra"
INTEGRATED_BUYING = "Integrado com compra"
FUNNEL_STATES = (UNREGISTERED, NOT_INTEGRATED, INTEGRATED_IDLE, INTEGRATED_BUYING)

# Priorities, in the order in which a seller works through them.
HIGH = "alta"
MEDIUM = "média"
VALIDATION = "validação"
MONITORING = "monitoramento"
PRIORITIES = (HIGH, MEDIUM, VALIDATION, MONITORING)


class Recommendation(NamedTuple):
    """A seller's recommended action for a portal user, and its priority."""

    action: str
    priority: str


# Recommendations for blocked customers, and for all others by funnel state.
BLOCKED_RECOMMENDATION = Recommendation("validar cadastro e financeiro", VALIDATION)
STATE_RECOMMENDATIONS = {
    UNREGISTERED: Recommendation("avaliar cadastro", MEDIUM),
    NOT_INTEGRATED: Recommendation("solicitar integração", HIGH),
    INTEGRATED_IDLE: Recommendation("ativar uso do canal", HIGH),
    INTEGRATED_BUYING: Recommendation("acompanhar cliente ativo", MONITORING),
}
